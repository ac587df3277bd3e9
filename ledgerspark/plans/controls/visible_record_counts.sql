-- How many records of each kind each user may and may not see.
WITH RECURSIVE below (company_key, member_key) AS (
    SELECT company_key, company_key FROM companies
    UNION ALL
    SELECT b.company_key, c.company_key FROM below b JOIN companies c ON c.parent_key = b.member_key
), reviews AS (
    SELECT *, unnest(['item', 'entry', 'expense', 'order', 'budget']) AS record_kind
    FROM (SELECT company_key, unnest(staff, max_depth := 2) FROM companies)
    JOIN (SELECT company_key, list(member_key) AS member_keys FROM below GROUP BY ALL) USING (company_key)
), records (record_kind, tag, record_count) AS (
    SELECT 'item', unit_key, count(*) FROM journal_items GROUP BY unit_key
    UNION ALL
    SELECT 'entry', unit_key, count(*) FROM journal_entries GROUP BY unit_key
    UNION ALL
    SELECT 'expense', unit_key, count(*) FROM expenses GROUP BY unit_key
    UNION ALL
    SELECT 'order', branch_key, count(*) FROM trade_orders WHERE order_kind <> 'pos' GROUP BY branch_key
    UNION ALL
    SELECT 'budget', company_key, count(*) FROM budgets GROUP BY company_key
), checked AS (
    SELECT user_key, record_kind, coalesce(record_count, 0) AS record_count,
        CASE record_kind WHEN 'order' THEN branch_role IS DISTINCT FROM 'member' OR tag = branch_key
            WHEN 'budget' THEN list_contains(member_keys, tag)
            ELSE tag IS NULL OR list_contains(unit_keys, tag) END AS is_visible
    FROM reviews
    LEFT JOIN records USING (record_kind)
)
SELECT user_key, record_kind, sum(if(is_visible, record_count, 0))::BIGINT AS visible_count,
    sum(if(is_visible, 0, record_count))::BIGINT AS hidden_count
FROM checked
GROUP BY ALL
