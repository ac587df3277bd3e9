-- The two journal lines of each expense on a sheet that can be posted.
WITH claims AS (
    SELECT * REPLACE (coalesce(sheet_unit_key, unit_key) AS unit_key),
        round(unit_amount::DECIMAL(38, 4) * quantity, 2)::DECIMAL(18, 2) AS amount
    FROM expenses
    WHERE sheet_id IS NOT NULL
), rejected AS (
    SELECT x.sheet_id
    FROM claims x
    JOIN companies c USING (company_key)
    LEFT JOIN (SELECT company_key, unnest(units, max_depth := 2) FROM companies) u
        ON u.company_key = x.company_key AND u.unit_key = x.unit_key
    WHERE if(x.unit_key IS NULL, c.self_balanced, u.unit_key IS NULL)
), accepted AS (
    FROM claims ANTI JOIN rejected USING (sheet_id)
)
SELECT expense_id, 'expense' AS line_kind, sheet_id, account_key, unit_key, amount AS balance FROM accepted
UNION ALL
SELECT expense_id, 'payable', sheet_id, payable_account, unit_key, -amount FROM accepted
