-- The settlements that close each till order's open receivables, oldest first.
WITH open_items AS (
    SELECT o.order_id, t.branch_key, i.account_key, i.item_id, i.posting_date,
        coalesce(i.maturity_date, i.posting_date) AS due_date,
        i.balance - (SELECT coalesce(sum(amount), 0) FROM settlements WHERE debit_item_id = i.item_id)
            + (SELECT coalesce(sum(amount), 0) FROM settlements WHERE credit_item_id = i.item_id) AS residual
    FROM trade_orders o
    JOIN journal_entries e USING (order_id)
    JOIN journal_items i USING (entry_id)
    JOIN accounts a USING (account_key)
    LEFT JOIN partners p ON p.partner_id = o.partner_id
    LEFT JOIN (SELECT unnest(tills, max_depth := 2) FROM companies) t USING (till_key)
    WHERE o.order_kind = 'pos' AND e.entry_state = 'posted' AND a.internal_type = 'receivable'
        AND i.reconciled IS NOT TRUE AND i.partner_id IS NOT DISTINCT FROM p.commercial_partner_id
), queued AS (
    SELECT *, abs(residual) AS size,
        sum(size) OVER (PARTITION BY order_id, account_key, sign(residual) ORDER BY due_date, item_id) AS reach
    FROM open_items
)
SELECT d.item_id AS debit_item_id, c.item_id AS credit_item_id, order_id,
    (least(d.reach, c.reach) - greatest(d.reach - d.size, c.reach - c.size))::DECIMAL(18, 2) AS amount,
    greatest(d.posting_date, c.posting_date) AS max_date, d.branch_key
FROM queued d
JOIN queued c USING (order_id, account_key)
WHERE d.residual > 0 AND c.residual < 0 AND amount > 0
