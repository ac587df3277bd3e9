-- Open receivables per branch and age bucket at each month end of 2024.
WITH effects (item_id, max_date, effect) AS (
    SELECT debit_item_id, max_date, -amount FROM settlements
    UNION ALL
    SELECT credit_item_id, max_date, amount FROM settlements
), month_ends AS (
    SELECT last_day(make_date(2024, number, 1)) AS as_of_date FROM range(1, 13) months (number)
), standing AS (
    SELECT m.as_of_date, i.company_key, i.branch_key,
        m.as_of_date - coalesce(i.maturity_date, i.posting_date) AS overdue,
        i.balance + (SELECT coalesce(sum(effect), 0) FROM effects s
            WHERE s.item_id = i.item_id AND s.max_date <= m.as_of_date) AS residual
    FROM journal_items i
    JOIN journal_entries e USING (entry_id)
    JOIN accounts a USING (account_key)
    JOIN month_ends m ON i.posting_date <= m.as_of_date
    WHERE e.entry_state = 'posted' AND i.branch_key IS NOT NULL AND i.unit_key IS NOT NULL
        AND i.partner_id IS NOT NULL AND a.internal_type = 'receivable'
)
SELECT as_of_date, company_key, branch_key, least(greatest(ceil(overdue / 30), 0), 5)::INTEGER AS age_bucket,
    count(*) AS item_count, sum(residual) AS open_amount
FROM standing
WHERE residual <> 0
GROUP BY ALL
