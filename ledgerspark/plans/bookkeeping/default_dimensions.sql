-- The branches and units that entries, orders and expenses gain from their user's defaults.
WITH gaps (record_kind, record_id, user_key, lacks_branch, lacks_unit) AS (
    SELECT 'entry', entry_id, user_key, branch_key IS NULL, unit_key IS NULL AND entry_type <> 'entry'
    FROM journal_entries
    UNION ALL
    SELECT 'order', order_id, user_key, branch_key IS NULL, false FROM trade_orders
    UNION ALL
    SELECT 'expense', expense_id, user_key, false, unit_key IS NULL FROM expenses
)
SELECT record_kind, record_id, user_key, if(lacks_branch, branch_key, NULL) AS new_branch_key,
    if(lacks_unit, unit_key, NULL) AS new_unit_key
FROM gaps
JOIN (SELECT unnest(staff, max_depth := 2) FROM companies) USING (user_key)
WHERE new_branch_key IS NOT NULL OR new_unit_key IS NOT NULL
