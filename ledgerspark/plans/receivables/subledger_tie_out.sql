-- Ledger balances against open items on 30 June 2024, per receivable or payable account and unit.
WITH effects (item_id, max_date, effect) AS (
    SELECT debit_item_id, max_date, -amount FROM settlements
    UNION ALL
    SELECT credit_item_id, max_date, amount FROM settlements
), standing AS (
    SELECT i.account_key, i.unit_key, i.balance,
        i.partner_id IS NOT NULL AND i.branch_key IS NOT NULL AND i.unit_key IS NOT NULL AS is_aged,
        i.balance + (SELECT coalesce(sum(effect), 0) FROM effects s
            WHERE s.item_id = i.item_id AND s.max_date <= DATE '2024-06-30') AS residual
    FROM journal_items i
    JOIN journal_entries e USING (entry_id)
    JOIN accounts a USING (account_key)
    WHERE e.entry_state = 'posted' AND a.internal_type IN ('receivable', 'payable')
        AND i.posting_date <= DATE '2024-06-30'
)
SELECT account_key, unit_key, sum(balance) AS ledger_balance, sum(if(is_aged, residual, 0)) AS aged_amount,
    sum(if(is_aged, 0, residual)) AS unreported_amount, sum(balance - residual) AS difference
FROM standing
GROUP BY ALL
