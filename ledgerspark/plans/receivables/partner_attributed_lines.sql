-- The settlements of 2024 between an item without a partner and an item with one.
WITH pairs (settlement_id, item_id, other_id, max_date, amount) AS (
    SELECT settlement_id, debit_item_id, credit_item_id, max_date, amount FROM settlements
    UNION ALL
    SELECT settlement_id, credit_item_id, debit_item_id, max_date, amount FROM settlements
)
SELECT settlement_id, i.item_id, other.partner_id, i.posting_date, i.account_key,
    if(other.balance > 0, 0, amount) AS debit, if(other.balance < 0, 0, amount) AS credit,
    if(other.balance > 0, -amount, amount) AS balance
FROM pairs
JOIN journal_items i USING (item_id)
JOIN journal_entries e USING (entry_id)
JOIN accounts a USING (account_key)
JOIN journal_items other ON other.item_id = pairs.other_id
WHERE year(max_date) = 2024 AND i.partner_id IS NULL AND other.partner_id IS NOT NULL
    AND e.entry_state = 'posted' AND i.branch_key IS NOT NULL AND i.unit_key IS NOT NULL
    AND a.internal_type IN ('receivable', 'payable')
