-- Each customer's turnover, alone and with all partners below it.
WITH RECURSIVE below (partner_id, member_id) AS (
    SELECT partner_id, partner_id FROM partners
    UNION ALL
    SELECT b.partner_id, p.partner_id FROM below b JOIN partners p ON p.parent_id = b.member_id
), lines AS (
    SELECT e.partner_id AS member_id, entry_id,
        -round(i.balance::DECIMAL(38, 2) * coalesce(c.report_rate, 1), 2) AS amount
    FROM journal_items i
    JOIN journal_entries e USING (entry_id)
    JOIN companies c ON c.company_key = i.company_key
    WHERE e.entry_state = 'posted' AND e.entry_type IN ('out_invoice', 'out_refund') AND i.product_key IS NOT NULL
)
SELECT partner_id, sum(if(member_id = partner_id, amount, 0)) AS own_amount, sum(amount) AS tree_amount,
    count(DISTINCT entry_id) AS tree_invoice_count
FROM below
JOIN lines USING (member_id)
GROUP BY partner_id
