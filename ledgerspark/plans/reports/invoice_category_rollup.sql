-- Posted and draft sales per salesperson under every product category and its parents.
WITH cuts AS (
    SELECT i.company_key, e.user_key, e.entry_state, i.balance, i.product_category || '/' AS path,
        unnest(generate_series(1, length(i.product_category) + 1)) AS cut
    FROM journal_items i
    JOIN journal_entries e USING (entry_id)
    WHERE e.entry_state IN ('draft', 'posted') AND e.entry_type IN ('out_invoice', 'out_refund')
        AND i.product_key IS NOT NULL AND i.product_category IS NOT NULL
)
SELECT company_key, user_key, left(path, cut - 1) AS category, count(*) AS line_count,
    -sum(if(entry_state = 'posted', balance, 0)) AS invoiced,
    -sum(if(entry_state = 'draft', balance, 0)) AS to_invoice
FROM cuts
WHERE substring(path, cut, 1) = '/'
GROUP BY ALL
