-- What had been settled of each item by 30 June 2024, per side.
WITH sides (item_id, side, max_date, amount, foreign_amount, currency) AS (
    SELECT debit_item_id, 'debit', max_date, amount, debit_amount_currency, debit_currency FROM settlements
    UNION ALL
    SELECT credit_item_id, 'credit', max_date, amount, credit_amount_currency, credit_currency FROM settlements
)
SELECT item_id, side, count(*) AS settlement_count, sum(amount) AS amount,
    coalesce(sum(foreign_amount), 0) AS amount_currency,
    bool_and((s.currency = i.currency) IS TRUE) AS same_currency
FROM sides s
LEFT JOIN journal_items i USING (item_id)
WHERE max_date <= DATE '2024-06-30'
GROUP BY item_id, side
