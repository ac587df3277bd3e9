-- The partner bank accounts that statements show as not yet known.
SELECT partner_id, account_number, count(DISTINCT bank_line_id) AS line_count, min(value_date) AS first_date
FROM bank_lines
WHERE partner_id IS NOT NULL AND account_number <> '' AND bank_account_known IS NOT TRUE
GROUP BY ALL
