-- The cash of the second quarter of 2024 that settled other entries, spread over their accounts.
WITH cash_accounts AS (
    SELECT unnest([default_account, receipts_account, payments_account]) AS account_key
    FROM (SELECT unnest(journals, max_depth := 2) FROM companies)
    WHERE journal_type IN ('bank', 'cash')
), tagged AS (
    SELECT i.*, (i.account_key IN (FROM cash_accounts)) IS TRUE AS is_cash,
        round(i.balance::DECIMAL(38, 2) * coalesce(c.report_rate, 1), 2) AS translated
    FROM journal_items i
    JOIN companies c USING (company_key)
    WHERE i.branch_key IS NOT NULL AND i.unit_key IS NOT NULL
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
), settled AS (
    SELECT i.entry_id, i.account_key, sum(amount) AS paid,
        (SELECT sum(balance) FROM tagged t
            WHERE t.entry_id = i.entry_id AND t.account_key = i.account_key) AS total
    FROM payments
    JOIN journal_items i USING (item_id)
    WHERE max_date BETWEEN DATE '2024-04-01' AND DATE '2024-06-30' AND i.entry_id NOT IN (FROM cash_entries)
    GROUP BY i.entry_id, i.account_key
), shares AS (
    SELECT entry_id, sum(paid) AS entry_paid, coalesce(sum(total), 0) AS entry_total FROM settled GROUP BY entry_id
), flows (account_key, trillionths) AS (
    SELECT account_key, (translated * entry_paid * 10000)::HUGEINT * 10000000000 // (entry_total * 100)::HUGEINT
    FROM tagged
    JOIN shares USING (entry_id)
    ANTI JOIN settled USING (entry_id, account_key)
    WHERE entry_total <> 0
    UNION ALL
    SELECT account_key, (-paid * 1000000000000)::HUGEINT
    FROM settled
    JOIN shares USING (entry_id)
    WHERE entry_total = 0 AND total IS NOT NULL
)
SELECT account_key, round(sum(trillionths)::DECIMAL(38, 0) * 0.000000000001, 6)::DOUBLE AS amount
FROM flows
GROUP BY account_key
