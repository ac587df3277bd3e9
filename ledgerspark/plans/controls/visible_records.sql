-- The records that user C02-S02 may see.
WITH RECURSIVE viewer AS (
    FROM (SELECT company_key, unnest(staff, max_depth := 2) FROM companies) WHERE user_key = 'C02-S02'
), below (company_key) AS (
    SELECT company_key FROM viewer
    UNION ALL
    SELECT c.company_key FROM below b JOIN companies c ON c.parent_key = b.company_key
), unit_bound (record_kind, record_id, company_key, unit_key) AS (
    SELECT 'item', item_id, company_key, unit_key FROM journal_items
    UNION ALL
    SELECT 'entry', entry_id, company_key, unit_key FROM journal_entries
    UNION ALL
    SELECT 'expense', expense_id, company_key, unit_key FROM expenses
)
SELECT record_kind, record_id, r.company_key
FROM unit_bound r
JOIN viewer v ON r.unit_key IS NULL OR list_contains(v.unit_keys, r.unit_key)
UNION ALL
SELECT 'order', order_id, o.company_key
FROM trade_orders o
JOIN viewer v ON v.branch_role IS DISTINCT FROM 'member' OR o.branch_key = v.branch_key
WHERE order_kind IN ('sale', 'purchase')
UNION ALL
SELECT 'budget', budget_id, company_key FROM budgets JOIN below USING (company_key)
