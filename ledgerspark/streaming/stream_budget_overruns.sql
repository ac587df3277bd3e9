-- The approved cost budget lines that are overspent once all items have arrived.
WITH lines AS (
    SELECT budget_id, budget_state, unnest(budget_lines, max_depth := 2) FROM budgets
), positions AS (
    SELECT unnest(positions, max_depth := 2) FROM companies
), actuals AS (
    SELECT position_key, analytic_key, line_date, amount
    FROM (SELECT account_key, unnest(analytic_lines, max_depth := 2) FROM journal_items)
    JOIN (SELECT position_key, unnest(account_keys) AS account_key FROM positions) USING (account_key)
), measured AS (
    SELECT budget_id, line_no, analytic_key, planned_amount,
        (SELECT coalesce(sum(amount), 0) FROM actuals a
            WHERE a.position_key = l.position_key AND a.analytic_key = l.analytic_key
                AND a.line_date BETWEEN l.date_from AND l.date_to) AS actual_amount
    FROM lines l
    WHERE budget_state IN ('validate', 'done') AND analytic_key IS NOT NULL AND planned_amount < 0
)
SELECT *, planned_amount - actual_amount AS overrun
FROM measured
WHERE actual_amount < planned_amount
