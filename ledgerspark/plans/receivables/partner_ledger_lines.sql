-- Each partner's receivable and payable items of 2024 with a balance that runs over all years.
WITH counted AS (
    SELECT i.item_id, i.partner_id, i.posting_date, i.maturity_date, i.account_key, e.entry_name,
        round(i.debit::DECIMAL(38, 2) * coalesce(c.report_rate, 1), 2)::DECIMAL(18, 2) AS debit,
        round(i.credit::DECIMAL(38, 2) * coalesce(c.report_rate, 1), 2)::DECIMAL(18, 2) AS credit
    FROM journal_items i
    JOIN journal_entries e USING (entry_id)
    JOIN accounts a USING (account_key)
    JOIN companies c ON c.company_key = i.company_key
    WHERE e.entry_state = 'posted' AND i.branch_key IS NOT NULL AND i.unit_key IS NOT NULL
        AND a.internal_type IN ('receivable', 'payable')
)
SELECT *, sum(debit - credit) OVER (PARTITION BY partner_id ORDER BY posting_date, item_id) AS running_balance
FROM counted
QUALIFY year(posting_date) = 2024
