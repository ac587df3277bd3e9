-- Posted customer invoices and refunds per salesperson and the month in which they fall due.
WITH due AS (
    SELECT entry_id, date_trunc('month', max(maturity_date))::DATE AS due_month FROM journal_items GROUP BY entry_id
)
SELECT i.company_key, e.user_key, due_month, count(*) AS line_count, count(DISTINCT entry_id) AS invoice_count,
    coalesce(sum(quantity), 0) AS quantity, -sum(balance) AS untaxed_amount
FROM journal_items i
JOIN journal_entries e USING (entry_id)
JOIN due USING (entry_id)
WHERE e.entry_state = 'posted' AND e.entry_type IN ('out_invoice', 'out_refund') AND i.product_key IS NOT NULL
GROUP BY ALL
