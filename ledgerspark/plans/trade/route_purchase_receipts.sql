-- Each confirmed purchase with the route of its goods receipt, or the reason why it has none.
WITH stores AS (
    SELECT unnest(warehouses, max_depth := 2) FROM companies
), routed AS (
    SELECT o.order_id, o.branch_key,
        (SELECT min(receipt_type) FROM stores w WHERE w.branch_key = o.branch_key) AS receipt_type,
        p.vendor_location, coalesce(nullif(b.purchase_terms, ''), o.terms) AS terms
    FROM trade_orders o
    LEFT JOIN (SELECT unnest(branches, max_depth := 2) FROM companies) b USING (branch_key)
    LEFT JOIN partners p USING (partner_id)
    WHERE o.order_kind = 'purchase' AND o.order_state = 'confirmed'
)
SELECT *, CASE WHEN branch_key IS NULL THEN 'no_branch' WHEN receipt_type IS NULL THEN 'no_warehouse'
    WHEN vendor_location IS NULL THEN 'no_vendor_location' ELSE 'routed' END AS outcome
FROM routed
