-- The receivable and payable items of the second quarter of 2024, with names and matching numbers.
WITH RECURSIVE sides (item_id, other_id, effect) AS (
    SELECT debit_item_id, credit_item_id, -amount FROM settlements
    UNION ALL
    SELECT credit_item_id, debit_item_id, amount FROM settlements
), reached (item_id, origin_id) AS (
    SELECT item_id, item_id FROM sides GROUP BY item_id HAVING item_id <= min(other_id)
    UNION
    SELECT other_id, origin_id FROM reached JOIN sides USING (item_id) WHERE other_id > origin_id
), numbers AS (
    SELECT item_id,
        if(bool_and((balance + effect = 0) IS TRUE) OVER (PARTITION BY matching_id), matching_id::VARCHAR, 'P')
            AS matching_number
    FROM (SELECT item_id, min(origin_id) AS matching_id FROM reached GROUP BY item_id)
    JOIN (SELECT item_id, sum(effect) AS effect FROM sides GROUP BY item_id) USING (item_id)
    LEFT JOIN journal_items USING (item_id)
)
SELECT i.item_id, i.partner_id, i.posting_date, e.entry_name, c.company_name, j.journal_code, a.account_code,
    a.account_name, p.partner_name,
    round(i.balance::DECIMAL(38, 2) * coalesce(c.report_rate, 1), 2)::DECIMAL(18, 2) AS balance, matching_number
FROM journal_items i
JOIN journal_entries e USING (entry_id)
JOIN accounts a USING (account_key)
JOIN companies c ON c.company_key = i.company_key
LEFT JOIN (SELECT unnest(journals, max_depth := 2) FROM companies) j ON j.journal_key = i.journal_key
LEFT JOIN partners p ON p.partner_id = i.partner_id
LEFT JOIN numbers USING (item_id)
WHERE e.entry_state = 'posted' AND i.branch_key IS NOT NULL AND i.unit_key IS NOT NULL
    AND a.internal_type IN ('receivable', 'payable')
    AND i.posting_date BETWEEN DATE '2024-04-01' AND DATE '2024-06-30'
