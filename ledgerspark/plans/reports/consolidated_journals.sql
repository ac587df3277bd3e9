-- The totals of 2024 per journal, account and month, and per company and month.
WITH counted AS (
    SELECT i.company_key, i.journal_key, i.account_key, date_trunc('month', i.posting_date)::DATE AS month_start,
        i.debit, i.credit, i.balance, unnest(['journal', 'account', 'month', 'company_month']) AS row_level
    FROM journal_items i
    JOIN journal_entries e USING (entry_id)
    WHERE e.entry_state = 'posted' AND i.branch_key IS NOT NULL AND i.unit_key IS NOT NULL
        AND year(i.posting_date) = 2024
)
SELECT row_level, company_key,
    if(row_level <> 'company_month', journal_key, NULL) AS journal_key,
    if(row_level IN ('account', 'month'), account_key, NULL) AS account_key,
    if(row_level IN ('month', 'company_month'), month_start, NULL) AS month_start,
    sum(debit) AS debit, sum(credit) AS credit, sum(balance) AS balance
FROM counted
GROUP BY 1, 2, 3, 4, 5
