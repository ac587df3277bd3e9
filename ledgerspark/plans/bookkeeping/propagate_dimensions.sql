-- The items whose unit or branch changes when they follow their entry and its stock move.
SELECT i.item_id, i.entry_id, i.unit_key AS old_unit_key, coalesce(e.unit_key, i.unit_key) AS new_unit_key,
    i.branch_key AS old_branch_key, if(m.move_id IS NULL, e.branch_key, m.branch_key) AS new_branch_key
FROM journal_items i
JOIN journal_entries e USING (entry_id)
LEFT JOIN stock_moves m ON m.move_id = e.move_id
WHERE old_unit_key IS DISTINCT FROM new_unit_key OR old_branch_key IS DISTINCT FROM new_branch_key
