-- Every expense, sheet, order and bank line with a wrong unit or without a branch.
WITH own_units AS (
    SELECT company_key, unnest(units, max_depth := 2) FROM companies
)
SELECT 'expense_unit_company' AS rule_name, expense_id AS record_id
FROM expenses ANTI JOIN own_units USING (company_key, unit_key)
WHERE company_key IS NOT NULL AND unit_key IS NOT NULL
UNION
SELECT 'expense_sheet_unit', expense_id FROM expenses WHERE sheet_id IS NOT NULL AND unit_key <> sheet_unit_key
UNION
SELECT 'sheet_unit_company', sheet_id
FROM expenses x ANTI JOIN own_units u ON u.company_key = x.company_key AND u.unit_key = x.sheet_unit_key
WHERE sheet_id IS NOT NULL AND company_key IS NOT NULL AND sheet_unit_key IS NOT NULL
UNION
SELECT 'order_missing_branch', order_id
FROM trade_orders
WHERE order_kind IN ('sale', 'purchase') AND branch_key IS NULL
UNION
SELECT 'bank_line_missing_branch', bank_line_id FROM bank_lines WHERE branch_key IS NULL
