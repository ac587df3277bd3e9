-- The items of the default trade review, once for each date mode under which they are in the quarter.
WITH chosen AS (
    SELECT i.*, a.account_class, a.carries_forward
    FROM journal_items i
    JOIN journal_entries e USING (entry_id)
    JOIN accounts a USING (account_key)
    JOIN (SELECT unnest(units, max_depth := 2) FROM companies) u ON u.unit_key = i.unit_key
    JOIN (SELECT unnest(journals, max_depth := 2) FROM companies) j ON j.journal_key = i.journal_key
    WHERE e.entry_state = 'posted' AND i.company_key IN ('C01', 'C02', 'C05')
        AND i.branch_key IN ('C01-B1', 'C01-B2', 'C02-B1', 'C03-B1', 'C05-B1') AND u.active
        AND j.journal_type IN ('sale', 'purchase', 'general') AND list_has_any(a.tag_keys, ['trade', 'audited'])
), dated AS (
    SELECT 'strict' AS date_mode, * FROM chosen WHERE posting_date BETWEEN DATE '2024-04-01' AND DATE '2024-06-30'
    UNION ALL
    SELECT 'opening', * FROM chosen WHERE posting_date < DATE '2024-04-01'
    UNION ALL
    SELECT 'carry', * FROM chosen
    WHERE posting_date <= DATE '2024-06-30' AND (posting_date >= DATE '2024-04-01' OR carries_forward)
    UNION ALL
    SELECT 'maturity', * FROM chosen WHERE maturity_date BETWEEN DATE '2024-04-01' AND DATE '2024-06-30'
)
SELECT date_mode, item_id, account_key, account_class, branch_key, unit_key, balance
FROM dated
