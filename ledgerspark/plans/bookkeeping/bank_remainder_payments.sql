-- The payment for what each bank line's booked payments leave of it.
WITH lines AS (
    SELECT *, row_number() OVER (PARTITION BY statement_id ORDER BY bank_line_id) AS statement_position
    FROM (SELECT DISTINCT * FROM bank_lines)
), remainders AS (
    SELECT b.bank_line_id,
        b.amount - coalesce(sum(i.balance) FILTER (b.match_kind = 'payment'), 0) AS remainder
    FROM (SELECT bank_line_id, amount, unnest(proposals, max_depth := 2) FROM lines) b
    LEFT JOIN journal_items i USING (item_id)
    GROUP BY b.bank_line_id, b.amount
    HAVING bool_or(b.match_kind IN ('counterpart', 'write_off'))
)
SELECT bank_line_id, statement_position, if(remainder > 0, 'inbound', 'outbound') AS payment_type,
    CASE WHEN partner_id IS NULL THEN NULL WHEN remainder > 0 THEN 'customer' ELSE 'supplier' END AS partner_type,
    partner_id, branch_key, value_date, coalesce(j.currency, c.currency) AS currency,
    abs(remainder)::DECIMAL(18, 2) AS amount
FROM lines
JOIN remainders USING (bank_line_id)
JOIN companies c USING (company_key)
LEFT JOIN (SELECT unnest(journals, max_depth := 2) FROM companies) j USING (journal_key)
WHERE remainder <> 0
