-- The items of the first half of 2024 in branches named Harbour Gate, once per export format.
SELECT unnest(['csv', 'json', 'parquet']) AS file_format, i.item_id, e.entry_name, i.posting_date,
    i.account_key, i.unit_key, i.debit, i.credit, coalesce(i.memo, '') AS memo
FROM journal_items i
LEFT JOIN journal_entries e USING (entry_id)
JOIN (SELECT unnest(branches, max_depth := 2) FROM companies) b ON b.branch_key = i.branch_key
WHERE b.branch_name = 'Harbour Gate' AND i.posting_date BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
