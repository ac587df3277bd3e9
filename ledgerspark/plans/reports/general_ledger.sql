-- Sums and opening balances per account for the second quarter of 2024, and earlier earnings per company.
WITH counted AS (
    SELECT i.company_key, i.account_key, i.posting_date, i.amount_currency,
        i.posting_date >= DATE '2024-01-01' OR a.carries_forward IS TRUE AS on_account,
        round(i.debit::DECIMAL(38, 2) * coalesce(c.report_rate, 1), 2) AS debit,
        round(i.credit::DECIMAL(38, 2) * coalesce(c.report_rate, 1), 2) AS credit,
        round(i.balance::DECIMAL(38, 2) * coalesce(c.report_rate, 1), 2) AS balance
    FROM journal_items i
    JOIN journal_entries e USING (entry_id)
    JOIN accounts a USING (account_key)
    JOIN companies c ON c.company_key = i.company_key
    WHERE e.entry_state = 'posted' AND i.branch_key IS NOT NULL AND i.unit_key IS NOT NULL
        AND i.posting_date <= DATE '2024-06-30'
), sections AS (
    SELECT 'sum' AS section, account_key AS group_key, * FROM counted WHERE on_account
    UNION ALL
    SELECT 'initial_balance', account_key, * FROM counted WHERE on_account AND posting_date < DATE '2024-04-01'
    UNION ALL
    SELECT 'unaffected_earnings', company_key, * FROM counted WHERE NOT on_account
)
SELECT section, group_key, max(posting_date) FILTER (section = 'sum') AS max_date,
    coalesce(sum(amount_currency), 0) AS amount_currency,
    sum(debit) AS debit, sum(credit) AS credit, sum(balance) AS balance
FROM sections
GROUP BY section, group_key
