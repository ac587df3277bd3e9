-- Monthly balances from all entries at once, counting the items that came after the books closed in July 2024.
WITH counted AS (
    SELECT i.account_key, i.branch_key, i.unit_key, date_trunc('month', i.posting_date)::DATE AS month_start,
        i.debit, i.credit, i.balance,
        e.created_at >= TIMESTAMP '2024-07-01' AND i.posting_date < DATE '2024-07-01' AS is_late
    FROM journal_items i
    JOIN journal_entries e USING (entry_id)
    WHERE e.entry_state = 'posted' AND i.branch_key IS NOT NULL AND i.unit_key IS NOT NULL
)
SELECT account_key, branch_key, unit_key, month_start, count(*) AS item_count,
    sum(debit) AS debit, sum(credit) AS credit,
    sum(sum(balance)) OVER (PARTITION BY account_key, branch_key, unit_key ORDER BY month_start) AS closing,
    count(*) FILTER (is_late) AS late_item_count
FROM counted
GROUP BY account_key, branch_key, unit_key, month_start
