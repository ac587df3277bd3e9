-- The first 100 active units that match "ret", with the number of their items.
SELECT unit_key, (row_number() OVER (ORDER BY unit_name, unit_key))::INTEGER AS list_position, unit_code,
    unit_name, (SELECT count(*) FROM journal_items i WHERE i.unit_key = u.unit_key) AS item_count
FROM (SELECT unnest(units, max_depth := 2) FROM companies) u
WHERE active AND (lower(unit_name) LIKE '%ret%' OR lower(unit_code) LIKE 'ret%')
QUALIFY list_position <= 100
