-- The records whose branch is not that of their order, or of its till.
WITH handed_on AS (
    SELECT o.order_id, if(o.order_kind = 'pos', t.branch_key, o.branch_key) AS new_branch_key
    FROM trade_orders o
    LEFT JOIN (SELECT unnest(tills, max_depth := 2) FROM companies) t USING (till_key)
), records (record_kind, record_id, order_id, old_branch_key) AS (
    SELECT 'order', order_id, order_id, branch_key FROM trade_orders
    UNION ALL
    SELECT 'entry', entry_id, order_id, branch_key FROM journal_entries
    UNION ALL
    SELECT 'item', item_id, order_id, i.branch_key FROM journal_items i JOIN journal_entries USING (entry_id)
    UNION ALL
    SELECT 'move', move_id, order_id, branch_key FROM stock_moves
)
SELECT record_kind, record_id, order_id, old_branch_key, new_branch_key
FROM records
JOIN handed_on USING (order_id)
WHERE old_branch_key IS DISTINCT FROM new_branch_key
