-- Each stock move with the root of its chain and the branch handed down from there.
WITH RECURSIVE chains (move_id, root_move_id, hops, branch_key) AS (
    SELECT m.move_id, m.move_id, 0,
        CASE WHEN o.order_id IS NULL THEN m.branch_key WHEN o.order_kind = 'pos' THEN t.branch_key
            ELSE o.branch_key END
    FROM stock_moves m
    LEFT JOIN trade_orders o ON o.order_id = m.order_id
    LEFT JOIN (SELECT unnest(tills, max_depth := 2) FROM companies) t USING (till_key)
    WHERE NOT EXISTS (FROM stock_moves above WHERE above.move_id = m.parent_move_id)
    UNION ALL
    SELECT m.move_id, c.root_move_id, c.hops + 1, c.branch_key
    FROM chains c
    JOIN stock_moves m ON m.parent_move_id = c.move_id
)
SELECT c.*, c.branch_key IS DISTINCT FROM m.branch_key AS changed
FROM chains c
JOIN stock_moves m USING (move_id)
