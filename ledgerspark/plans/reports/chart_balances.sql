-- The trial balance of the second quarter of 2024 for every account in the chart, used or not.
WITH counted AS (
    SELECT i.company_key,
        if(i.posting_date < DATE '2024-01-01' AND a.carries_forward IS NOT TRUE,
            'unaffected_earnings', i.account_key) AS account_key,
        i.posting_date < DATE '2024-04-01' AS is_earlier,
        round(i.debit::DECIMAL(38, 2) * coalesce(c.report_rate, 1), 2) AS debit,
        round(i.credit::DECIMAL(38, 2) * coalesce(c.report_rate, 1), 2) AS credit
    FROM journal_items i
    JOIN journal_entries e USING (entry_id)
    JOIN accounts a USING (account_key)
    JOIN companies c ON c.company_key = i.company_key
    WHERE e.entry_state = 'posted' AND i.branch_key IS NOT NULL AND i.unit_key IS NOT NULL
        AND i.posting_date <= DATE '2024-06-30'
    UNION ALL
    SELECT company_key, account_key, false, 0, 0 FROM accounts
)
SELECT company_key, account_key, sum(if(is_earlier, debit - credit, 0)) AS opening,
    sum(if(is_earlier, 0, debit)) AS debit, sum(if(is_earlier, 0, credit)) AS credit,
    sum(debit - credit) AS closing
FROM counted
GROUP BY ALL
