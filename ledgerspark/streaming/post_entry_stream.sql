-- The ledger lines of every accepted document once the whole feed has arrived.
WITH winners AS (
    FROM entry_feed
    QUALIFY row_number() OVER (PARTITION BY document_key ORDER BY revision DESC, message_id DESC) = 1
), lines AS (
    SELECT document_key, company_key, line_no, line.account_key, coalesce(unit_key, line.unit_key) AS unit_key,
        coalesce(line.debit, 0) - coalesce(line.credit, 0) AS balance
    FROM (SELECT *, unnest(entry_lines) AS line, generate_subscripts(entry_lines, 1) AS line_no FROM winners)
), sound AS (
    SELECT l.document_key, count(*) AS line_count
    FROM lines l
    JOIN companies c USING (company_key)
    LEFT JOIN accounts a ON a.company_key = l.company_key AND a.account_key = l.account_key
    LEFT JOIN (SELECT company_key, unnest(units, max_depth := 2) FROM companies) u
        ON u.company_key = l.company_key AND u.unit_key = l.unit_key
    GROUP BY l.document_key
    HAVING sum(l.balance) = 0 AND bool_and(a.account_key IS NOT NULL)
        AND bool_and(if(l.unit_key IS NULL, c.self_balanced IS NOT TRUE, u.unit_key IS NOT NULL))
), clearing AS (
    SELECT document_key, clearing_account, unit_key, -sum(balance) AS opposite
    FROM lines
    JOIN companies USING (company_key)
    WHERE self_balanced
    GROUP BY document_key, clearing_account, unit_key
    HAVING opposite <> 0
), accepted AS (
    SELECT w.document_key, line_count, if(m.move_id IS NULL, w.branch_key, m.branch_key) AS branch_key
    FROM winners w
    JOIN sound USING (document_key)
    JOIN (SELECT company_key, unnest(journals, max_depth := 2) FROM companies) j USING (company_key, journal_key)
    LEFT JOIN stock_moves m ON m.move_id = w.move_id
    WHERE w.posting_date IS NOT NULL AND (w.unit_key <> j.unit_key) IS NOT TRUE
        AND w.document_key NOT IN (SELECT document_key FROM clearing WHERE clearing_account IS NULL)
)
SELECT document_key, line_no::INTEGER AS line_no, account_key, unit_key, balance::DECIMAL(18, 2) AS balance,
    branch_key
FROM lines
JOIN accepted USING (document_key)
UNION ALL
SELECT document_key, (line_count + row_number() OVER (PARTITION BY document_key ORDER BY unit_key))::INTEGER,
    clearing_account, unit_key, opposite::DECIMAL(18, 2), branch_key
FROM clearing
JOIN accepted USING (document_key)
