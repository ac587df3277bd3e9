-- Each open sale with the warehouse, terms and tax number of its branch.
WITH stores AS (
    SELECT unnest(warehouses, max_depth := 2) FROM companies
)
SELECT o.order_id, o.branch_key,
    (SELECT min(warehouse_key) FROM stores w WHERE w.branch_key = o.branch_key) AS warehouse_key,
    coalesce(nullif(b.sale_terms, ''), o.terms) AS terms, nullif(b.tax_number, '') AS tax_number
FROM trade_orders o
LEFT JOIN (SELECT unnest(branches, max_depth := 2) FROM companies) b USING (branch_key)
WHERE o.order_kind = 'sale' AND o.order_state IN ('draft', 'confirmed')
