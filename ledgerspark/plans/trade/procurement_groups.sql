-- The procurement groups to create or refresh for confirmed orders.
WITH wanted AS (
    SELECT *, if(order_kind = 'sale', shipping_partner_id, partner_id) AS wanted_partner,
        if(order_kind = 'sale', picking_policy, NULL) AS wanted_policy
    FROM trade_orders
    WHERE order_state = 'confirmed' AND order_kind IN ('sale', 'purchase')
)
SELECT order_id, 'create' AS change_kind, order_name AS group_name, wanted_partner AS group_partner_id,
    wanted_policy AS group_policy
FROM wanted
WHERE wanted.group_name IS NULL
UNION ALL
SELECT order_id, 'update', group_name, wanted_partner, wanted_policy
FROM wanted
WHERE group_name IS NOT NULL AND order_kind = 'sale'
    AND (group_partner_id IS DISTINCT FROM wanted_partner OR group_policy IS DISTINCT FROM wanted_policy)
