-- Every item and entry that breaks a unit or balance rule.
WITH own_units AS (
    SELECT company_key, unnest(units, max_depth := 2) FROM companies
)
SELECT 'item_unit_company' AS rule_name, item_id AS record_id, company_key
FROM journal_items ANTI JOIN own_units USING (company_key, unit_key)
WHERE unit_key IS NOT NULL
UNION ALL
SELECT 'item_header_unit', item_id, i.company_key
FROM journal_items i JOIN journal_entries e USING (entry_id)
WHERE i.unit_key <> e.unit_key
UNION ALL
SELECT 'item_missing_unit', item_id, company_key
FROM journal_items JOIN companies USING (company_key)
WHERE self_balanced AND unit_key IS NULL
UNION ALL
SELECT 'entry_unit_company', entry_id, company_key
FROM journal_entries ANTI JOIN own_units USING (company_key, unit_key)
WHERE unit_key IS NOT NULL
UNION ALL
SELECT 'entry_journal_unit', entry_id, company_key
FROM journal_entries e JOIN (SELECT unnest(journals, max_depth := 2) FROM companies) j USING (journal_key)
WHERE e.unit_key <> j.unit_key
UNION ALL
SELECT 'entry_unbalanced', entry_id, company_key
FROM journal_entries e
WHERE (SELECT sum(balance) FROM journal_items i WHERE i.entry_id = e.entry_id) <> 0
