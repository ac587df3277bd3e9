-- Each settlement from either side, with the item at the other end.
WITH sides (settlement_id, side, item_id, other_item_id, amount, max_date) AS (
    SELECT settlement_id, 'debit', debit_item_id, credit_item_id, amount, max_date FROM settlements
    UNION ALL
    SELECT settlement_id, 'credit', credit_item_id, debit_item_id, amount, max_date FROM settlements
)
SELECT settlement_id, side, i.item_id, other_item_id, other.entry_id AS other_entry_id,
    other.partner_id AS other_partner_id, amount, max_date,
    i.branch_key IS DISTINCT FROM other.branch_key AS crosses_branch,
    i.unit_key IS DISTINCT FROM other.unit_key AS crosses_unit
FROM sides
JOIN journal_items i USING (item_id)
JOIN journal_items other ON other.item_id = other_item_id
