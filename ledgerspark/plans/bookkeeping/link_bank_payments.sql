-- Each free bank item that a bank line claims as a payment, under the lowest claiming line.
WITH linked AS (
    SELECT i.item_id, b.bank_line_id, b.branch_key, b.value_date, i.posting_date, e.invoice_ids,
        e.entry_state = 'draft' AND e.payment_type IS NOT NULL AND j.post_at_bank_rec IS TRUE AS posted_now
    FROM (SELECT bank_line_id, branch_key, value_date, unnest(proposals, max_depth := 2) FROM bank_lines) b
    JOIN journal_items i USING (item_id)
    JOIN journal_entries e USING (entry_id)
    LEFT JOIN (SELECT unnest(journals, max_depth := 2) FROM companies) j ON j.journal_key = e.journal_key
    WHERE b.match_kind = 'payment' AND i.bank_line_id IS NULL
    QUALIFY row_number() OVER (PARTITION BY i.item_id ORDER BY b.bank_line_id) = 1
), paid AS (
    SELECT item_id, count(*) AS invoice_count
    FROM (SELECT item_id, unnest(invoice_ids) AS entry_id FROM linked WHERE posted_now)
    JOIN journal_entries USING (entry_id)
    WHERE payment_state = 'in_payment'
    GROUP BY item_id
)
SELECT item_id, bank_line_id, branch_key, posted_now, if(posted_now, value_date, posting_date) AS posting_date,
    coalesce(invoice_count, 0) AS paid_invoice_count
FROM linked
LEFT JOIN paid USING (item_id)
