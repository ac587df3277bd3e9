-- Net and tax amounts per tax and account for a quarter, the one before it, and the same one a year earlier.
WITH periods (period_number, first_day) AS (
    VALUES (0, DATE '2024-04-01'), (1, DATE '2024-01-01'), (2, DATE '2023-04-01')
), counted AS (
    SELECT i.*, p.period_number
    FROM journal_items i
    JOIN journal_entries e USING (entry_id)
    JOIN periods p ON p.first_day = date_trunc('quarter', i.posting_date)
    WHERE e.entry_state = 'posted' AND i.branch_key IS NOT NULL AND i.unit_key IS NOT NULL
), shares (tax_key, account_key, period_number, tax_exigible, net, tax) AS (
    SELECT unnest(tax_keys), account_key, period_number, tax_exigible, balance, 0 FROM counted
    UNION ALL
    SELECT tax_line_key, account_key, period_number, tax_exigible, 0, balance FROM counted
)
SELECT tax_key, account_key, period_number, tax_name, sum(net) AS net_amount, sum(tax) AS tax_amount
FROM shares
JOIN (SELECT unnest(taxes, max_depth := 2) FROM companies) USING (tax_key)
WHERE cash_basis IS NOT TRUE OR tax_exigible
GROUP BY ALL
