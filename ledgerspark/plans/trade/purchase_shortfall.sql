-- The confirmed purchase lines that their stock moves do not cover.
WITH lines AS (
    -- Quantities and steps are counted in ten-thousandths and factors are integers, for an exact division.
    SELECT order_id, line_no, product_key, branch_key, shipping_partner_id, uom, stock_uom,
        (quantity::DECIMAL(38, 4) * 10000)::HUGEINT AS ordered,
        (uom_factor::DECIMAL(38, 10) * 10000000000)::HUGEINT AS line_factor,
        (uom_step::DECIMAL(38, 4) * 10000)::HUGEINT AS line_step,
        (stock_factor::DECIMAL(38, 10) * 10000000000)::HUGEINT AS own_factor,
        (stock_step::DECIMAL(38, 4) * 10000)::HUGEINT AS own_step
    FROM (SELECT *, unnest(order_lines, max_depth := 2) FROM trade_orders)
    WHERE order_kind = 'purchase' AND order_state = 'confirmed' AND product_type IN ('product', 'consu')
), moved AS (
    SELECT order_id, line_no, destination,
        (m.quantity::DECIMAL(38, 4) * 10000)::HUGEINT * line_factor AS dividend,
        (m.uom_factor::DECIMAL(38, 10) * 10000000000)::HUGEINT * line_step AS divisor,
        sign(dividend) * ((2 * abs(dividend) + divisor) // (2 * divisor)) * line_step AS converted
    FROM stock_moves m
    JOIN lines USING (order_id, line_no)
    WHERE move_state <> 'cancel' AND destination <> 'supplier'
), sums AS (
    SELECT order_id, line_no, sum(converted) AS converted FROM moved GROUP BY ALL
), gaps AS (
    SELECT lines.*, coalesce(converted, 0) AS received, ordered - received AS gap,
        (2 * gap * own_factor + line_factor * own_step) // (2 * line_factor * own_step) * own_step AS stock_gap
    FROM lines
    LEFT JOIN sums USING (order_id, line_no)
)
SELECT order_id, line_no, product_key, branch_key, received::DECIMAL(18, 0) * 0.0001 AS covered, stock_uom,
    if(uom = stock_uom, gap, stock_gap)::DECIMAL(18, 0) * 0.0001 AS move_quantity
FROM gaps
WHERE 2 * gap >= line_step
