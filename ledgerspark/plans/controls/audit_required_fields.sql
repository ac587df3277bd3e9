-- How many records of each kind lack each of their required fields.
WITH fields (record_kind, field_name, is_missing) AS (
    SELECT 'user', 'branch_key', branch_key IS NULL FROM (SELECT unnest(staff, max_depth := 2) FROM companies)
    UNION ALL
    SELECT 'unit', unnest(['unit_code', 'unit_name']), unnest([unit_code IS NULL, unit_name IS NULL])
    FROM (SELECT unnest(units, max_depth := 2) FROM companies)
    UNION ALL
    SELECT 'order', 'branch_key', branch_key IS NULL FROM trade_orders WHERE order_kind IN ('sale', 'purchase')
    UNION ALL
    SELECT 'bank_line', 'branch_key', branch_key IS NULL FROM (SELECT DISTINCT * FROM bank_lines)
    UNION ALL
    SELECT 'budget_line', unnest(['position_key', 'date_from', 'date_to', 'planned_amount']),
        unnest([position_key IS NULL, date_from IS NULL, date_to IS NULL, planned_amount IS NULL])
    FROM (SELECT unnest(budget_lines, max_depth := 2) FROM budgets)
)
SELECT record_kind, field_name, count(*) AS record_count, count(*) FILTER (is_missing) AS missing_count
FROM fields
GROUP BY ALL
