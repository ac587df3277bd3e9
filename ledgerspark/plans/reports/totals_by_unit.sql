-- Counts and sums of posted items, invoices and payments per company and unit.
WITH posted AS (
    FROM journal_entries WHERE entry_state = 'posted'
), records (record_kind, company_key, unit_key, amount) AS (
    SELECT 'item', i.company_key, i.unit_key, i.balance FROM journal_items i JOIN posted USING (entry_id)
    UNION ALL
    SELECT 'invoice', e.company_key, e.unit_key,
        (SELECT -sum(balance) FROM journal_items i WHERE i.entry_id = e.entry_id AND i.product_key IS NOT NULL)
    FROM posted e
    WHERE entry_type <> 'entry'
    UNION ALL
    SELECT 'payment', e.company_key, j.unit_key, if(payment_type = 'inbound', payment_amount, -payment_amount)
    FROM posted e
    LEFT JOIN (SELECT unnest(journals, max_depth := 2) FROM companies) j USING (journal_key)
    WHERE payment_type IS NOT NULL
)
SELECT record_kind, company_key, unit_key, count(*) AS record_count, coalesce(sum(amount), 0) AS amount
FROM records
GROUP BY ALL
