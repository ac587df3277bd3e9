-- Each batch of expenses, and whether it makes a sheet.
WITH batches AS (
    SELECT batch_id,
        CASE WHEN bool_or(unit_key IS NULL) THEN 'missing_unit'
            WHEN count(DISTINCT unit_key) > 1 THEN 'mixed_units' ELSE 'created' END AS outcome,
        any_value(unit_key) AS some_unit, count(*) AS expense_count,
        sum(round(unit_amount::DECIMAL(38, 4) * quantity, 2)) AS total_amount
    FROM expenses
    WHERE batch_id IS NOT NULL
    GROUP BY batch_id
)
SELECT batch_id, outcome, if(outcome = 'created', some_unit, NULL) AS unit_key, expense_count, total_amount
FROM batches
