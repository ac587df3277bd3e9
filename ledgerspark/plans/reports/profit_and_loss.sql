-- Monthly income, expense and result per company, branch and unit, with the year to date.
WITH counted AS (
    SELECT i.company_key, i.branch_key, i.unit_key, date_trunc('month', i.posting_date)::DATE AS month_start,
        a.account_class, round(i.balance::DECIMAL(38, 2) * coalesce(c.report_rate, 1), 2) AS balance
    FROM journal_items i
    JOIN journal_entries e USING (entry_id)
    JOIN accounts a USING (account_key)
    JOIN companies c ON c.company_key = i.company_key
    WHERE e.entry_state = 'posted' AND i.branch_key IS NOT NULL AND i.unit_key IS NOT NULL
        AND a.account_class IN ('income', 'expense')
), months AS (
    SELECT company_key, branch_key, unit_key, month_start,
        -sum(if(account_class = 'income', balance, 0)) AS income,
        sum(if(account_class = 'expense', balance, 0)) AS expense, -sum(balance) AS net_result
    FROM counted
    GROUP BY ALL
)
SELECT *, sum(net_result) OVER (
    PARTITION BY company_key, branch_key, unit_key, year(month_start) ORDER BY month_start) AS year_to_date
FROM months
