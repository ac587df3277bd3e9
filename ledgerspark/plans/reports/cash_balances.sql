-- The cash accounts at both ends of the second quarter of 2024, under their French names.
WITH cash_accounts AS (
    SELECT unnest([default_account, receipts_account, payments_account]) AS account_key
    FROM (SELECT unnest(journals, max_depth := 2) FROM companies)
    WHERE journal_type IN ('bank', 'cash')
), counted AS (
    SELECT i.account_key, i.posting_date,
        round(i.balance::DECIMAL(38, 2) * coalesce(c.report_rate, 1), 2) AS balance
    FROM journal_items i
    JOIN journal_entries e USING (entry_id)
    JOIN companies c ON c.company_key = i.company_key
    WHERE e.entry_state = 'posted' AND i.branch_key IS NOT NULL AND i.unit_key IS NOT NULL
        AND i.posting_date <= DATE '2024-06-30' AND i.account_key IN (FROM cash_accounts)
)
SELECT a.account_key, a.account_code, coalesce(nullif(t.account_name, ''), a.account_name) AS account_name,
    sum(if(posting_date < DATE '2024-04-01', balance, 0)) AS opening, sum(balance) AS closing
FROM counted
JOIN accounts a USING (account_key)
LEFT JOIN (SELECT account_key, unnest(translations, max_depth := 2) FROM accounts) t
    ON t.account_key = a.account_key AND t.lang = 'fr'
GROUP BY 1, 2, 3
