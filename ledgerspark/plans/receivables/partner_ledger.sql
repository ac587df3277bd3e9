-- The partner ledger of the second quarter of 2024, with partnerless items attributed through settlements.
WITH counted AS (
    SELECT i.item_id, i.partner_id, i.posting_date,
        round(i.debit::DECIMAL(38, 2) * coalesce(c.report_rate, 1), 2) AS debit,
        round(i.credit::DECIMAL(38, 2) * coalesce(c.report_rate, 1), 2) AS credit
    FROM journal_items i
    JOIN journal_entries e USING (entry_id)
    JOIN accounts a USING (account_key)
    JOIN companies c ON c.company_key = i.company_key
    WHERE e.entry_state = 'posted' AND i.branch_key IS NOT NULL AND i.unit_key IS NOT NULL
        AND a.internal_type IN ('receivable', 'payable')
), pairs (item_id, other_id, max_date, amount) AS (
    SELECT debit_item_id, credit_item_id, max_date, amount FROM settlements
    UNION ALL
    SELECT credit_item_id, debit_item_id, max_date, amount FROM settlements
), movements (partner_id, dated, debit, credit, attributed) AS (
    SELECT partner_id, posting_date, debit, credit, 0 FROM counted
    UNION ALL
    SELECT other.partner_id, max_date, 0, 0, if(other.balance > 0, -amount, amount)
    FROM pairs
    JOIN counted USING (item_id)
    JOIN journal_items other ON other.item_id = pairs.other_id
    WHERE counted.partner_id IS NULL AND other.partner_id IS NOT NULL
), placed AS (
    SELECT *, dated < DATE '2024-04-01' AS is_earlier FROM movements WHERE dated <= DATE '2024-06-30'
)
SELECT partner_id, sum(if(is_earlier, debit - credit, 0)) AS opening,
    sum(if(is_earlier, 0, debit)) AS debit, sum(if(is_earlier, 0, credit)) AS credit,
    sum(if(is_earlier, attributed, 0)) AS attributed_opening,
    sum(if(is_earlier, 0, attributed)) AS attributed_period, sum(debit - credit + attributed) AS closing
FROM placed
GROUP BY partner_id
