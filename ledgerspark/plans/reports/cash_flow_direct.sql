-- The part of the cash entries of the second quarter of 2024 that settles nothing, per account.
WITH cash_accounts AS (
    SELECT unnest([default_account, receipts_account, payments_account]) AS account_key
    FROM (SELECT unnest(journals, max_depth := 2) FROM companies)
    WHERE journal_type IN ('bank', 'cash')
), tagged AS (
    SELECT i.*, coalesce(c.report_rate, 1) AS rate, (i.account_key IN (FROM cash_accounts)) IS TRUE AS is_cash
    FROM journal_items i
    JOIN companies c USING (company_key)
    WHERE i.branch_key IS NOT NULL AND i.unit_key IS NOT NULL
), cash_entries AS (
    SELECT entry_id
    FROM tagged t
    JOIN journal_entries e USING (entry_id)
    WHERE e.entry_state = 'posted' AND is_cash AND t.posting_date BETWEEN DATE '2024-04-01' AND DATE '2024-06-30'
), in_period AS (
    FROM settlements WHERE max_date BETWEEN DATE '2024-04-01' AND DATE '2024-06-30'
), parts (item_id, amount) AS (
    SELECT item_id, balance FROM tagged
    UNION ALL
    SELECT credit_item_id, amount FROM in_period
    UNION ALL
    SELECT debit_item_id, -amount FROM in_period
)
SELECT account_key, sum(round(amount::DECIMAL(38, 2) * rate, 2)) AS amount
FROM tagged
JOIN parts USING (item_id)
WHERE NOT is_cash AND entry_id IN (FROM cash_entries)
GROUP BY account_key
