-- Control totals of the items that load and of those that go to the quarantine.
WITH checked AS (
    SELECT i.*, sum(i.balance) OVER (PARTITION BY i.entry_id) = 0
        AND e.entry_id IS NOT NULL AND a.account_key IS NOT NULL AS is_sound
    FROM journal_items i
    LEFT JOIN journal_entries e ON e.entry_id = i.entry_id
    LEFT JOIN accounts a ON a.account_key = i.account_key
)
SELECT company_key, year(posting_date)::INTEGER AS posting_year, if(is_sound, 'loaded', 'quarantined') AS outcome,
    count(*) AS item_count, count(DISTINCT entry_id) AS entry_count, sum(debit) AS debit, sum(credit) AS credit,
    coalesce(sum(length(memo)), 0)::BIGINT AS memo_chars
FROM checked
GROUP BY ALL
