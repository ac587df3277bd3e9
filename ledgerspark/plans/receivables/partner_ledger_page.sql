-- The first 80 receivable and payable lines of 2024 for each partner.
SELECT i.partner_id,
    row_number() OVER (PARTITION BY i.partner_id ORDER BY i.posting_date, i.item_id) AS line_no,
    i.item_id, i.posting_date, i.balance,
    greatest(count(*) OVER (PARTITION BY i.partner_id) - 80, 0) AS remaining_count
FROM journal_items i
JOIN journal_entries e USING (entry_id)
JOIN accounts a USING (account_key)
WHERE e.entry_state = 'posted' AND i.branch_key IS NOT NULL AND i.unit_key IS NOT NULL
    AND year(i.posting_date) = 2024 AND a.internal_type IN ('receivable', 'payable')
QUALIFY line_no <= 80
