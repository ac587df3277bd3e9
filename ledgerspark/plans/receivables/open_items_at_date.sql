-- The receivable and payable items that were still open on 30 June 2024.
WITH last_dates AS (
    SELECT item_id, max(max_date) AS last_settled_date
    FROM (SELECT unnest([debit_item_id, credit_item_id]) AS item_id, max_date FROM settlements)
    GROUP BY item_id
)
SELECT i.item_id, i.account_key, i.partner_id, i.balance, last_settled_date
FROM journal_items i
JOIN journal_entries e USING (entry_id)
JOIN accounts a USING (account_key)
LEFT JOIN last_dates USING (item_id)
WHERE e.entry_state = 'posted' AND a.internal_type IN ('receivable', 'payable')
    AND i.posting_date <= DATE '2024-06-30'
    AND (i.reconciled IS NOT TRUE OR last_settled_date > DATE '2024-06-30')
