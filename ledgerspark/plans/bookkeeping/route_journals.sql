-- The journal to which each draft moves whose unit is not its journal's.
WITH books AS (
    SELECT company_key, unnest(journals, max_depth := 2) FROM companies
)
SELECT e.entry_id, e.unit_key, e.journal_key AS old_journal_key, other.journal_key AS new_journal_key,
    other.journal_key IS NULL OR (other.unit_key <> e.unit_key) IS TRUE AS still_conflicts
FROM journal_entries e
LEFT JOIN books own ON own.journal_key = e.journal_key
LEFT JOIN books other ON other.company_key = e.company_key AND other.journal_type = own.journal_type
WHERE e.entry_state = 'draft' AND e.unit_key IS NOT NULL AND own.unit_key IS DISTINCT FROM e.unit_key
QUALIFY row_number() OVER (
    PARTITION BY e.entry_id ORDER BY other.unit_key IS DISTINCT FROM e.unit_key, other.journal_key) = 1
