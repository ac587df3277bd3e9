-- The units that the user may choose on each draft entry and each expense without a sheet.
WITH editable (record_kind, record_id, company_key, user_key, current_unit) AS (
    SELECT 'entry', entry_id, company_key, user_key, unit_key FROM journal_entries WHERE entry_state = 'draft'
    UNION ALL
    SELECT 'expense', expense_id, company_key, user_key, unit_key FROM expenses WHERE sheet_id IS NULL
)
SELECT record_kind, record_id, u.unit_key, (u.unit_key = current_unit) IS TRUE AS is_current
FROM editable
JOIN (SELECT company_key, unnest(units, max_depth := 2) FROM companies) u USING (company_key)
JOIN (SELECT unnest(staff, max_depth := 2) FROM companies) s USING (user_key)
WHERE u.active AND list_contains(s.unit_keys, u.unit_key)
