-- Every rule that a bank line's proposed matches break.
WITH proposed AS (
    SELECT bank_line_id, statement_id, entry_name, unnest(proposals, max_depth := 2) FROM bank_lines
)
SELECT bank_line_id, 'unknown_item' AS rule_name, statement_id
FROM proposed ANTI JOIN journal_items USING (item_id)
WHERE match_kind IN ('payment', 'counterpart')
UNION
SELECT p.bank_line_id, 'payment_on_statement', statement_id
FROM proposed p JOIN journal_items i USING (item_id)
WHERE match_kind = 'payment' AND i.bank_line_id IS NOT NULL
UNION
SELECT p.bank_line_id, 'counterpart_reconciled', statement_id
FROM proposed p JOIN journal_items i USING (item_id)
WHERE match_kind = 'counterpart' AND i.reconciled
UNION
SELECT bank_line_id, 'line_already_booked', statement_id FROM proposed SEMI JOIN journal_items USING (bank_line_id)
UNION
SELECT bank_line_id, 'numbering_gap', statement_id
FROM proposed
WHERE entry_name <> ''
GROUP BY bank_line_id, statement_id
HAVING NOT bool_or(match_kind IN ('counterpart', 'write_off'))
