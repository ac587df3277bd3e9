-- What cash paid of each entry and account in the second quarter of 2024, and out of what total.
WITH cash_accounts AS (
    SELECT unnest([default_account, receipts_account, payments_account]) AS account_key
    FROM (SELECT unnest(journals, max_depth := 2) FROM companies)
    WHERE journal_type IN ('bank', 'cash')
), tagged AS (
    SELECT *, (account_key IN (FROM cash_accounts)) IS TRUE AS is_cash
    FROM journal_items
    WHERE branch_key IS NOT NULL AND unit_key IS NOT NULL
), cash_entries AS (
    SELECT entry_id
    FROM tagged t
    JOIN journal_entries e USING (entry_id)
    WHERE e.entry_state = 'posted' AND is_cash AND t.posting_date BETWEEN DATE '2024-04-01' AND DATE '2024-06-30'
), paying AS (
    FROM tagged WHERE NOT is_cash AND entry_id IN (FROM cash_entries)
), payments (item_id, max_date, amount) AS (
    SELECT debit_item_id, max_date, amount FROM settlements JOIN paying ON item_id = credit_item_id AND credit > 0
    UNION ALL
    SELECT credit_item_id, max_date, -amount FROM settlements JOIN paying ON item_id = debit_item_id AND debit > 0
)
SELECT i.entry_id, i.account_key, sum(amount) AS paid,
    (SELECT coalesce(sum(balance), 0) FROM tagged t
        WHERE t.entry_id = i.entry_id AND t.account_key = i.account_key) AS total
FROM payments
JOIN journal_items i USING (item_id)
WHERE max_date BETWEEN DATE '2024-04-01' AND DATE '2024-06-30' AND i.entry_id NOT IN (FROM cash_entries)
GROUP BY i.entry_id, i.account_key
