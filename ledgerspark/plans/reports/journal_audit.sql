-- Every item of the second quarter of 2024, numbered within its journal, with labels and journal totals.
SELECT i.item_id, i.journal_key,
    row_number() OVER (PARTITION BY i.journal_key ORDER BY e.entry_name NULLS FIRST, i.item_id) AS line_no,
    if(coalesce(e.entry_name, '') IN ('', '/'), '*' || i.entry_id, e.entry_name) AS entry_label,
    a.account_code,
    coalesce(left(p.partner_name, 23), '') AS partner_label,
    coalesce(left(i.memo, 35), '') AS memo_label,
    i.debit, i.credit,
    sum(i.debit) OVER (PARTITION BY i.journal_key) AS journal_debit,
    sum(i.credit) OVER (PARTITION BY i.journal_key) AS journal_credit
FROM journal_items i
LEFT JOIN journal_entries e USING (entry_id)
LEFT JOIN accounts a USING (account_key)
LEFT JOIN partners p ON p.partner_id = i.partner_id
WHERE i.posting_date BETWEEN DATE '2024-04-01' AND DATE '2024-06-30'
