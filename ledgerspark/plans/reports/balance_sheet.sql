-- The balance sheet of each company and unit on 30 June 2024.
WITH counted AS (
    SELECT i.company_key, i.unit_key,
        CASE WHEN a.account_class NOT IN ('income', 'expense') THEN a.account_class
            WHEN i.posting_date < DATE '2024-01-01' THEN 'prior' ELSE 'current' END AS heading,
        round(i.balance::DECIMAL(38, 2) * coalesce(c.report_rate, 1), 2) AS balance
    FROM journal_items i
    JOIN journal_entries e USING (entry_id)
    JOIN accounts a USING (account_key)
    JOIN companies c ON c.company_key = i.company_key
    WHERE e.entry_state = 'posted' AND i.branch_key IS NOT NULL AND i.unit_key IS NOT NULL
        AND i.posting_date <= DATE '2024-06-30'
)
SELECT company_key, unit_key,
    sum(if(heading = 'asset', balance, 0)) AS assets,
    -sum(if(heading = 'liability', balance, 0)) AS liabilities,
    -sum(if(heading = 'equity', balance, 0)) AS equity,
    -sum(if(heading = 'prior', balance, 0)) AS prior_earnings,
    -sum(if(heading = 'current', balance, 0)) AS current_earnings,
    sum(balance) AS imbalance
FROM counted
GROUP BY ALL
