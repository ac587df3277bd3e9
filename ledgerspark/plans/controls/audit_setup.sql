-- Every fault in the companies' set-up.
WITH own_units AS (
    SELECT company_key, unnest(units, max_depth := 2) FROM companies
), own_positions AS (
    SELECT company_key, unnest(positions, max_depth := 2) FROM companies
)
SELECT 'no_clearing_account' AS rule_name, company_key AS record_key, company_key
FROM companies
WHERE self_balanced AND clearing_account IS NULL
UNION
SELECT 'cash_journal_unit', journal_key, company_key
FROM (SELECT company_key, unnest(journals, max_depth := 2) FROM companies WHERE self_balanced)
WHERE journal_type IN ('bank', 'cash') AND unit_key IS NULL
UNION
SELECT 'duplicate_unit_code', u.unit_key, company_key
FROM own_units u JOIN own_units other USING (company_key, unit_code)
WHERE u.unit_key <> other.unit_key
UNION
SELECT 'duplicate_unit_name', u.unit_key, company_key
FROM own_units u JOIN own_units other USING (company_key, unit_name)
WHERE u.unit_key <> other.unit_key
UNION
SELECT 'warehouse_location_branch', warehouse_key, company_key
FROM (SELECT company_key, unnest(warehouses, max_depth := 2) FROM companies)
WHERE input_branch IS DISTINCT FROM branch_key OR stock_branch IS DISTINCT FROM branch_key
    OR output_branch IS DISTINCT FROM branch_key
UNION
SELECT 'till_location_branch', till_key, company_key
FROM (SELECT company_key, unnest(tills, max_depth := 2) FROM companies)
WHERE branch_key IS NOT NULL AND location_key IS NOT NULL AND location_branch IS DISTINCT FROM branch_key
UNION
SELECT 'position_no_accounts', position_key, company_key
FROM own_positions
WHERE coalesce(len(account_keys), 0) = 0
UNION
SELECT 'position_deprecated_account', position_key, p.company_key
FROM own_positions p JOIN accounts a ON list_contains(p.account_keys, a.account_key)
WHERE a.deprecated
UNION
SELECT 'user_missing_branch', user_key, company_key
FROM (SELECT company_key, unnest(staff, max_depth := 2) FROM companies)
WHERE branch_key IS NULL
