-- Each budget's state after its requested change, if the workflow allows that.
WITH allowed (budget_state, requested_state, next_state) AS (
    VALUES ('draft', 'confirm', 'confirm'), ('confirm', 'validate', 'validate'), ('validate', 'done', 'done'),
        ('confirm', 'cancel', 'cancel'), ('validate', 'cancel', 'cancel'), ('cancel', 'draft', 'draft')
)
SELECT budget_id, budget_state AS old_state, coalesce(next_state, budget_state) AS new_state,
    CASE WHEN requested_state IS NULL THEN 'none' WHEN next_state IS NULL THEN 'refused'
        ELSE 'applied' END AS outcome
FROM budgets
LEFT JOIN allowed USING (budget_state, requested_state)
