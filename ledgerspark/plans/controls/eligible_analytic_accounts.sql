-- The cost centres that are open to each draft entry's company and unit.
SELECT e.entry_id, a.analytic_key, a.analytic_name
FROM journal_entries e
JOIN (SELECT company_key, unnest(analytic_accounts, max_depth := 2) FROM companies) a
    ON (a.shared OR a.company_key = e.company_key)
    AND (coalesce(len(a.unit_keys), 0) = 0 OR list_contains(a.unit_keys, e.unit_key))
WHERE e.entry_state = 'draft'
