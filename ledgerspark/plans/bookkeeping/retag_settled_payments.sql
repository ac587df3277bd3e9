-- The destination items that move to the unit of the invoices that their payment settled.
WITH pairs (item_id, other_id) AS (
    SELECT debit_item_id, credit_item_id FROM settlements
    UNION ALL
    SELECT credit_item_id, debit_item_id FROM settlements
), targets AS (
    SELECT i.entry_id, max(invoice.unit_key) AS target_unit
    FROM pairs
    JOIN journal_items i USING (item_id)
    JOIN journal_items other ON other.item_id = pairs.other_id
    JOIN journal_entries invoice ON invoice.entry_id = other.entry_id AND invoice.entry_type <> 'entry'
    GROUP BY i.entry_id
    HAVING count(DISTINCT invoice.unit_key) = 1
), retagged AS (
    SELECT i.item_id, i.entry_id, i.unit_key AS old_unit_key,
        if(i.account_key = p.destination_account, target_unit, i.unit_key) AS new_unit_key, i.balance,
        c.self_balanced AND c.clearing_account IS NOT NULL AS can_clear
    FROM journal_entries p
    JOIN targets USING (entry_id)
    JOIN companies c USING (company_key)
    LEFT JOIN (SELECT unnest(journals, max_depth := 2) FROM companies) j USING (journal_key)
    JOIN journal_items i USING (entry_id)
    WHERE p.entry_state = 'posted' AND p.payment_type IS NOT NULL AND j.unit_key IS DISTINCT FROM target_unit
        AND NOT (p.grouped IS TRUE
            AND EXISTS (FROM journal_entries e WHERE e.run_id = p.run_id AND e.entry_id <> p.entry_id))
), per_unit AS (
    SELECT entry_id, new_unit_key, sum(balance) AS balance FROM retagged GROUP BY ALL
), due AS (
    SELECT entry_id, if(count(new_unit_key) >= 2, count(*) FILTER (balance <> 0), 0) AS due_count
    FROM per_unit
    GROUP BY entry_id
)
SELECT item_id, entry_id, old_unit_key, new_unit_key, balance, if(can_clear, due_count, 0) AS clearing_count
FROM retagged
JOIN due USING (entry_id)
WHERE old_unit_key IS DISTINCT FROM new_unit_key
