-- Each draft's unit once it follows its journal, and how many of its items change with it.
SELECT e.entry_id, e.unit_key AS old_unit_key,
    coalesce(j.unit_key, if(e.payment_type IS NULL, e.unit_key, NULL)) AS new_unit_key,
    count(i.item_id) FILTER (j.unit_key IS NOT NULL AND j.unit_key IS DISTINCT FROM e.unit_key
        AND j.unit_key IS DISTINCT FROM i.unit_key) AS changed_item_count
FROM journal_entries e
LEFT JOIN (SELECT unnest(journals, max_depth := 2) FROM companies) j USING (journal_key)
LEFT JOIN journal_items i USING (entry_id)
WHERE e.entry_state = 'draft'
GROUP BY 1, 2, 3
