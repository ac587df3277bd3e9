-- Each record and required field that it lacks.
SELECT 'user' AS record_kind, user_key AS record_key, 'branch_key' AS field_name
FROM (SELECT unnest(staff, max_depth := 2) FROM companies)
WHERE branch_key IS NULL
UNION ALL
SELECT 'unit', unit_key,
    unnest(list_where(['unit_code', 'unit_name'], [unit_code IS NULL, unit_name IS NULL]))
FROM (SELECT unnest(units, max_depth := 2) FROM companies)
UNION ALL
SELECT 'order', order_id::VARCHAR, 'branch_key'
FROM trade_orders
WHERE order_kind IN ('sale', 'purchase') AND branch_key IS NULL
UNION ALL
SELECT DISTINCT 'bank_line', bank_line_id::VARCHAR, 'branch_key' FROM bank_lines WHERE branch_key IS NULL
UNION ALL
SELECT 'budget_line', budget_id || '/' || line_no, unnest(list_where(
    ['position_key', 'date_from', 'date_to', 'planned_amount'],
    [position_key IS NULL, date_from IS NULL, date_to IS NULL, planned_amount IS NULL]))
FROM (SELECT budget_id, unnest(budget_lines, max_depth := 2) FROM budgets)
