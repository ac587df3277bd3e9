-- Invoice measures per company, type and month: by branch and unit, by either, and by neither.
WITH lines AS (
    SELECT i.*, e.entry_type, unnest(['branch_unit', 'branch', 'unit', 'all']) AS row_level
    FROM journal_items i
    JOIN journal_entries e USING (entry_id)
    WHERE e.entry_state = 'posted' AND e.entry_type <> 'entry' AND i.product_key IS NOT NULL
)
SELECT company_key, entry_type, date_trunc('month', posting_date)::DATE AS month_start, row_level,
    if(row_level IN ('branch_unit', 'branch'), branch_key, NULL) AS branch_key,
    if(row_level IN ('branch_unit', 'unit'), unit_key, NULL) AS unit_key,
    count(*) AS line_count, count(DISTINCT entry_id) AS invoice_count,
    coalesce(sum(quantity), 0) AS quantity, -sum(balance) AS untaxed_amount
FROM lines
GROUP BY 1, 2, 3, 4, 5, 6
