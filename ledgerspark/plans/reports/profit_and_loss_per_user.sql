-- Each user's result for 2024 over the branches and units that they may see.
WITH RECURSIVE below (company_key, member_key) AS (
    SELECT company_key, company_key FROM companies
    UNION ALL
    SELECT b.company_key, c.company_key FROM below b JOIN companies c ON c.parent_key = b.member_key
), users AS (
    SELECT company_key, unnest(staff, max_depth := 2) FROM companies
), seen AS (
    SELECT s.user_key, b.branch_key, u.unit_key
    FROM users s
    JOIN (SELECT company_key, unnest(branches, max_depth := 2) FROM companies) b ON b.company_key = s.company_key
    JOIN below ON below.company_key = s.company_key
    JOIN (SELECT company_key, unnest(units, max_depth := 2) FROM companies) u ON u.company_key = below.member_key
    WHERE u.active AND (s.branch_role IS DISTINCT FROM 'member' OR list_contains(s.branch_keys, b.branch_key))
        AND (s.unit_role IS DISTINCT FROM 'member' OR list_contains(s.unit_keys, u.unit_key))
), counted AS (
    SELECT seen.user_key, a.account_class,
        round(i.balance::DECIMAL(38, 2) * coalesce(c.report_rate, 1), 2) AS balance
    FROM journal_items i
    JOIN journal_entries e USING (entry_id)
    JOIN accounts a USING (account_key)
    JOIN companies c ON c.company_key = i.company_key
    JOIN seen ON seen.branch_key = i.branch_key AND seen.unit_key = i.unit_key
    WHERE e.entry_state = 'posted' AND year(i.posting_date) = 2024 AND a.account_class IN ('income', 'expense')
)
SELECT user_key, count(balance) AS item_count, -sum(if(account_class = 'income', balance, 0)) AS income,
    sum(if(account_class = 'expense', balance, 0)) AS expense, -coalesce(sum(balance), 0) AS net_result
FROM users
LEFT JOIN counted USING (user_key)
GROUP BY user_key
