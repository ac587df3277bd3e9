-- The items of the second quarter of 2024, with names and the running balance of their account.
WITH counted AS (
    SELECT i.item_id, i.account_key, i.posting_date, i.memo, e.entry_name, j.journal_code, a.account_name,
        p.partner_name,
        round(i.debit::DECIMAL(38, 2) * coalesce(c.report_rate, 1), 2)::DECIMAL(18, 2) AS debit,
        round(i.credit::DECIMAL(38, 2) * coalesce(c.report_rate, 1), 2)::DECIMAL(18, 2) AS credit
    FROM journal_items i
    JOIN journal_entries e USING (entry_id)
    JOIN accounts a USING (account_key)
    JOIN companies c ON c.company_key = i.company_key
    LEFT JOIN (SELECT unnest(journals, max_depth := 2) FROM companies) j ON j.journal_key = i.journal_key
    LEFT JOIN partners p ON p.partner_id = i.partner_id
    WHERE e.entry_state = 'posted' AND i.branch_key IS NOT NULL AND i.unit_key IS NOT NULL
        AND (a.carries_forward OR i.posting_date >= DATE '2024-01-01')
)
SELECT *, sum(debit - credit) OVER (PARTITION BY account_key ORDER BY posting_date, item_id) AS running_balance
FROM counted
QUALIFY posting_date BETWEEN DATE '2024-04-01' AND DATE '2024-06-30'
