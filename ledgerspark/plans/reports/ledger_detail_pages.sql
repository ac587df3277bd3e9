-- The items of 2024 by account and the attributed lines by partner, in pages of 80.
WITH RECURSIVE sides (settlement_id, item_id, other_id, max_date, amount, effect) AS (
    SELECT settlement_id, debit_item_id, credit_item_id, max_date, amount, -amount FROM settlements
    UNION ALL
    SELECT settlement_id, credit_item_id, debit_item_id, max_date, amount, amount FROM settlements
), reached (item_id, origin_id) AS (
    SELECT item_id, item_id FROM sides GROUP BY item_id HAVING item_id <= min(other_id)
    UNION
    SELECT other_id, origin_id FROM reached JOIN sides USING (item_id) WHERE other_id > origin_id
), matched AS (
    SELECT item_id, matching_id, bool_and((balance + effect = 0) IS TRUE) OVER (PARTITION BY matching_id) AS is_full
    FROM (SELECT item_id, min(origin_id) AS matching_id FROM reached GROUP BY item_id)
    JOIN (SELECT item_id, sum(effect) AS effect FROM sides GROUP BY item_id) USING (item_id)
    LEFT JOIN journal_items USING (item_id)
), counted AS (
    SELECT i.*, e.entry_name, a.account_name, a.internal_type, c.report_rate
    FROM journal_items i
    JOIN journal_entries e USING (entry_id)
    LEFT JOIN accounts a USING (account_key)
    LEFT JOIN companies c ON c.company_key = i.company_key
    WHERE e.entry_state = 'posted' AND i.branch_key IS NOT NULL AND i.unit_key IS NOT NULL
), lines (listing, group_key, item_id, settlement_id, partner_id, balance) AS (
    SELECT 'account', account_key, item_id, NULL::BIGINT, partner_id,
        round(balance::DECIMAL(38, 2) * coalesce(report_rate, 1), 2)
    FROM counted
    WHERE year(posting_date) = 2024
    UNION ALL
    SELECT 'attributed', other.partner_id::VARCHAR, i.item_id, settlement_id, other.partner_id,
        if(other.balance > 0, -amount, amount)
    FROM sides
    JOIN counted i USING (item_id)
    JOIN journal_items other ON other.item_id = sides.other_id
    WHERE year(max_date) = 2024 AND i.partner_id IS NULL AND other.partner_id IS NOT NULL
        AND i.internal_type IN ('receivable', 'payable')
)
SELECT listing, group_key,
    row_number() OVER (PARTITION BY listing, group_key ORDER BY posting_date, item_id, settlement_id) AS line_no,
    (line_no - 1) // 80 + 1 AS page_no, item_id, settlement_id, posting_date, maturity_date, memo, entry_name,
    j.journal_code, account_name, p.partner_name, i.currency, amount_currency, l.balance::DECIMAL(18, 2) AS balance,
    matching_id, is_full
FROM lines l
JOIN counted i USING (item_id)
LEFT JOIN (SELECT unnest(journals, max_depth := 2) FROM companies) j USING (journal_key)
LEFT JOIN partners p ON p.partner_id = l.partner_id
LEFT JOIN matched USING (item_id)
