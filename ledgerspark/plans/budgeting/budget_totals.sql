-- Planned, actual and expected totals at noon on 15 June 2024, per budget and per cost centre.
WITH lines AS (
    SELECT budget_id, budget_state, unnest(budget_lines, max_depth := 2) FROM budgets
), positions AS (
    SELECT unnest(positions, max_depth := 2) FROM companies
), actuals AS (
    SELECT position_key, analytic_key, line_date, amount
    FROM (SELECT account_key, unnest(analytic_lines, max_depth := 2) FROM journal_items)
    JOIN (SELECT position_key, unnest(account_keys) AS account_key FROM positions) USING (account_key)
), measured AS (
    SELECT l.*, TIMESTAMP '2024-06-15 12:00:00' AS as_of,
        (SELECT coalesce(sum(amount), 0) FROM actuals a
            WHERE a.position_key = l.position_key AND a.analytic_key = l.analytic_key
                AND a.line_date BETWEEN l.date_from AND l.date_to) AS actual_amount,
        CASE WHEN paid_date IS NOT NULL THEN if(date_to <= paid_date, 0, planned_amount)
            WHEN as_of < date_from THEN 0
            WHEN as_of < date_to
                THEN planned_amount * (epoch(as_of) - epoch(date_from)) / (epoch(date_to) - epoch(date_from))
            ELSE planned_amount END::DOUBLE AS theoretical_amount
    FROM lines l
)
SELECT 'budget' AS row_level, budget_id, NULL AS analytic_key, count(*) AS line_count,
    sum(planned_amount) AS planned_amount, sum(actual_amount) AS actual_amount,
    fsum(theoretical_amount) AS theoretical_amount
FROM measured
GROUP BY budget_id
UNION ALL
SELECT 'analytic_account', NULL, analytic_key, count(*), sum(planned_amount), sum(actual_amount),
    fsum(theoretical_amount)
FROM measured
WHERE analytic_key IS NOT NULL
GROUP BY analytic_key
