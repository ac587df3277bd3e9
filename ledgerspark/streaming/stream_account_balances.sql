-- Account balances per branch, unit and year once all items have arrived.
SELECT i.account_key, i.branch_key, i.unit_key, year(i.posting_date)::INTEGER AS posting_year,
    count(*) AS item_count,
    sum(round(i.debit::DECIMAL(38, 2) * coalesce(c.report_rate, 1), 2)) AS debit,
    sum(round(i.credit::DECIMAL(38, 2) * coalesce(c.report_rate, 1), 2)) AS credit,
    sum(round(i.balance::DECIMAL(38, 2) * coalesce(c.report_rate, 1), 2)) AS balance,
    max(i.posting_date) AS max_date
FROM journal_items i
JOIN journal_entries e USING (entry_id)
JOIN companies c ON c.company_key = i.company_key
WHERE e.entry_state = 'posted' AND i.branch_key IS NOT NULL AND i.unit_key IS NOT NULL
GROUP BY 1, 2, 3, 4
