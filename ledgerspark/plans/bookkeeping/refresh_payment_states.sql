-- What is due on each posted invoice, and the payment state that follows from it.
WITH sides (item_id, other_id, effect) AS (
    SELECT debit_item_id, credit_item_id, -amount FROM settlements
    UNION ALL
    SELECT credit_item_id, debit_item_id, amount FROM settlements
), settled AS (
    SELECT s.item_id, sum(effect) AS effect, bool_or(e.entry_state = 'draft' AND e.payment_type IS NOT NULL) AS waits
    FROM sides s
    LEFT JOIN journal_items other ON other.item_id = s.other_id
    LEFT JOIN journal_entries e USING (entry_id)
    GROUP BY s.item_id
), owed AS (
    SELECT entry_id, balance, balance + coalesce(effect, 0) AS residual, waits
    FROM journal_items
    JOIN accounts USING (account_key)
    LEFT JOIN settled USING (item_id)
    WHERE internal_type IN ('receivable', 'payable')
), invoices AS (
    SELECT entry_id, payment_state AS stored_state, coalesce(sum(abs(balance)), 0) AS total_amount,
        sum(if(sign(residual) = sign(balance), abs(residual), 0)) AS due_amount, bool_or(waits) AS waits
    FROM journal_entries
    LEFT JOIN owed USING (entry_id)
    WHERE entry_state = 'posted' AND entry_type <> 'entry'
    GROUP BY ALL
)
SELECT entry_id, total_amount, due_amount,
    CASE WHEN due_amount = 0 THEN if(waits, 'in_payment', 'paid')
        WHEN due_amount < total_amount THEN 'partial' ELSE 'not_paid' END AS payment_state,
    payment_state IS DISTINCT FROM stored_state AS changed
FROM invoices
