-- The budget lines of cost positions against the actuals from 15 February through 15 May 2024.
WITH lines AS (
    SELECT budget_id, budget_state, unnest(budget_lines, max_depth := 2) FROM budgets
), positions AS (
    SELECT unnest(positions, max_depth := 2) FROM companies
), actuals AS (
    SELECT position_key, analytic_key, line_date, amount
    FROM (SELECT account_key, unnest(analytic_lines, max_depth := 2) FROM journal_items)
    JOIN (SELECT position_key, unnest(account_keys) AS account_key FROM positions) USING (account_key)
), clipped AS (
    SELECT *, least(date_to, DATE '2024-05-15') - greatest(date_from, DATE '2024-02-15') AS overlap FROM lines
)
SELECT budget_id, line_no, position_name,
    (SELECT coalesce(sum(amount), 0) FROM actuals a
        WHERE a.position_key = l.position_key AND a.analytic_key = l.analytic_key
            AND a.line_date BETWEEN DATE '2024-02-15' AND DATE '2024-05-15') AS actual_amount,
    if(overlap > 0, planned_amount::DOUBLE * overlap / (date_to - date_from), 0) AS theoretical_amount
FROM clipped l
JOIN positions USING (position_key)
WHERE contains(lower(position_name), 'cost')
