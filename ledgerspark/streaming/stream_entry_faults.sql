-- Per company and day, the distinct feed messages that break each posting rule.
WITH messages AS (
    SELECT DISTINCT * FROM entry_feed
), lines AS (
    SELECT message_id, company_key, coalesce(unit_key, line.unit_key) AS unit_key,
        coalesce(line.debit, 0) - coalesce(line.credit, 0) AS balance
    FROM (SELECT *, unnest(entry_lines) AS line FROM messages)
), sums AS (
    SELECT l.message_id, sum(l.balance) AS balance, bool_or(l.unit_key IS NULL) AS has_missing,
        bool_or(l.unit_key IS NOT NULL AND u.unit_key IS NULL) AS has_foreign
    FROM lines l
    LEFT JOIN (SELECT company_key, unnest(units, max_depth := 2) FROM companies) u
        ON u.company_key = l.company_key AND u.unit_key = l.unit_key
    GROUP BY l.message_id
)
SELECT company_key, m.sent_at::DATE AS sent_date, count(*) AS message_count,
    count(*) FILTER (balance IS NULL) AS empty_count,
    count(*) FILTER (balance <> 0) AS unbalanced_count,
    count(*) FILTER (c.self_balanced AND has_missing) AS missing_unit_count,
    count(*) FILTER (has_foreign) AS foreign_unit_count,
    count(*) FILTER (m.unit_key <> j.unit_key) AS journal_unit_count
FROM messages m
JOIN companies c USING (company_key)
LEFT JOIN sums USING (message_id)
LEFT JOIN (SELECT company_key, unnest(journals, max_depth := 2) FROM companies) j USING (company_key, journal_key)
GROUP BY 1, 2
