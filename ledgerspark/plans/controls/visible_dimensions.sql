-- The branches, units and cost centres that each user may see, in name order.
WITH RECURSIVE below (company_key, member_key) AS (
    SELECT company_key, company_key FROM companies
    UNION ALL
    SELECT b.company_key, c.company_key FROM below b JOIN companies c ON c.parent_key = b.member_key
), users AS (
    SELECT company_key, unnest(staff, max_depth := 2) FROM companies
), visible (user_key, dimension_kind, dimension_key, dimension_name, default_key) AS (
    SELECT s.user_key, 'branch', b.branch_key, b.branch_name, s.branch_key
    FROM users s
    JOIN (SELECT company_key, unnest(branches, max_depth := 2) FROM companies) b USING (company_key)
    WHERE s.branch_role IS DISTINCT FROM 'member' OR list_contains(s.branch_keys, b.branch_key)
    UNION ALL
    SELECT s.user_key, 'unit', u.unit_key, u.unit_name, s.unit_key
    FROM users s
    JOIN below USING (company_key)
    JOIN (SELECT company_key, unnest(units, max_depth := 2) FROM companies) u ON u.company_key = below.member_key
    WHERE u.active AND (s.unit_role IS DISTINCT FROM 'member' OR list_contains(s.unit_keys, u.unit_key))
    UNION ALL
    SELECT s.user_key, 'analytic_account', a.analytic_key, a.analytic_name, NULL
    FROM users s
    JOIN (SELECT unnest(analytic_accounts, max_depth := 2) FROM companies) a
        ON coalesce(len(a.unit_keys), 0) = 0 OR list_has_any(a.unit_keys, s.unit_keys)
)
SELECT user_key, dimension_kind, dimension_key, dimension_name,
    (row_number() OVER by_name)::INTEGER AS list_position, (dimension_key = default_key) IS TRUE AS selected
FROM visible
WINDOW by_name AS (PARTITION BY user_key, dimension_kind ORDER BY dimension_name, dimension_key)
