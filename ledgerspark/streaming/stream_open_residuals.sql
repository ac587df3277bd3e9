-- The open amount of each settled item once all settlements have arrived.
WITH effects (item_id, max_date, effect) AS (
    SELECT debit_item_id, max_date, -amount FROM settlements
    UNION ALL
    SELECT credit_item_id, max_date, amount FROM settlements
)
SELECT item_id, balance + sum(effect) AS residual, count(*) AS settlement_count,
    max(max_date) AS last_settled_date,
    CASE WHEN residual = 0 THEN 'settled' WHEN sign(residual) = sign(balance) THEN 'open'
        ELSE 'overpaid' END AS settle_state
FROM effects
JOIN journal_items USING (item_id)
GROUP BY item_id, balance
