-- The general ledger of the second quarter of 2024 and of the three quarters before it.
WITH periods (period_number, first_day, last_day) AS (
    VALUES (0, DATE '2024-04-01', DATE '2024-06-30'), (1, DATE '2024-01-01', DATE '2024-03-31'),
        (2, DATE '2023-10-01', DATE '2023-12-31'), (3, DATE '2023-07-01', DATE '2023-09-30')
), counted AS (
    SELECT p.period_number, i.company_key, i.account_key, i.posting_date < p.first_day AS is_earlier,
        year(i.posting_date) = year(p.first_day) OR a.carries_forward IS TRUE AS on_account,
        round(i.debit::DECIMAL(38, 2) * coalesce(c.report_rate, 1), 2) AS debit,
        round(i.credit::DECIMAL(38, 2) * coalesce(c.report_rate, 1), 2) AS credit,
        round(i.balance::DECIMAL(38, 2) * coalesce(c.report_rate, 1), 2) AS balance
    FROM journal_items i
    JOIN journal_entries e USING (entry_id)
    JOIN accounts a USING (account_key)
    JOIN companies c ON c.company_key = i.company_key
    JOIN periods p ON i.posting_date <= p.last_day
    WHERE e.entry_state = 'posted' AND i.branch_key IS NOT NULL AND i.unit_key IS NOT NULL
), sections AS (
    SELECT 'sum' AS section, account_key AS group_key, * FROM counted WHERE on_account
    UNION ALL
    SELECT 'initial_balance', account_key, * FROM counted WHERE on_account AND is_earlier
    UNION ALL
    SELECT 'unaffected_earnings', company_key, * FROM counted WHERE NOT on_account AND period_number = 3
)
SELECT period_number, section, group_key, sum(debit) AS debit, sum(credit) AS credit, sum(balance) AS balance
FROM sections
GROUP BY ALL
