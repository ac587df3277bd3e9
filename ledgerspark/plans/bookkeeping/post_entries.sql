-- The outcome of posting each draft that has items.
WITH per_unit AS (
    SELECT e.entry_id, e.company_key, coalesce(e.unit_key, i.unit_key) AS unit_key,
        sum(i.balance) AS balance, sum(i.debit) AS debit
    FROM journal_entries e
    JOIN journal_items i USING (entry_id)
    WHERE e.entry_state = 'draft'
    GROUP BY 1, 2, 3
), per_entry AS (
    SELECT p.entry_id, sum(p.balance) AS balance, sum(p.debit) AS debit,
        bool_or(p.unit_key IS NOT NULL AND u.unit_key IS NULL) AS has_foreign,
        bool_or(p.unit_key IS NULL) AS has_missing,
        count(*) FILTER (p.balance <> 0) AS due_count, sum(greatest(-p.balance, 0)) AS due_debit
    FROM per_unit p
    LEFT JOIN (SELECT company_key, unnest(units, max_depth := 2) FROM companies) u
        ON u.company_key = p.company_key AND u.unit_key = p.unit_key
    GROUP BY p.entry_id
), checked AS (
    SELECT p.*,
        CASE WHEN p.balance <> 0 THEN 'unbalanced'
            WHEN has_foreign THEN 'foreign_unit'
            WHEN e.unit_key <> j.unit_key THEN 'journal_unit'
            WHEN c.self_balanced AND has_missing THEN 'missing_unit'
            WHEN c.self_balanced AND due_count > 0 AND c.clearing_account IS NULL THEN 'no_clearing_account'
            ELSE 'posted' END AS outcome,
        outcome = 'posted' AND c.self_balanced AS clears
    FROM per_entry p
    JOIN journal_entries e USING (entry_id)
    JOIN companies c USING (company_key)
    LEFT JOIN (SELECT unnest(journals, max_depth := 2) FROM companies) j USING (journal_key)
)
SELECT entry_id, outcome, if(clears, due_count, 0) AS clearing_count, if(clears, due_debit, 0) AS clearing_debit,
    debit + clearing_debit AS total_debit
FROM checked
