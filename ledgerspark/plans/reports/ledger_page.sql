-- Lines 21 to 100 of 2024 on each receivable, payable and liquidity account.
SELECT i.account_key,
    row_number() OVER (PARTITION BY i.account_key ORDER BY i.posting_date, i.item_id) AS line_no,
    i.item_id, i.posting_date, i.balance,
    greatest(count(*) OVER (PARTITION BY i.account_key) - 100, 0) AS remaining_count
FROM journal_items i
JOIN journal_entries e USING (entry_id)
JOIN accounts a USING (account_key)
WHERE e.entry_state = 'posted' AND i.branch_key IS NOT NULL AND i.unit_key IS NOT NULL
    AND year(i.posting_date) = 2024 AND a.internal_type IN ('receivable', 'payable', 'liquidity')
QUALIFY line_no BETWEEN 21 AND 100
