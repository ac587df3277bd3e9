-- The newest message of each document, with its user's default tags and whether it is complete.
WITH winners AS (
    FROM entry_feed
    QUALIFY row_number() OVER (PARTITION BY document_key ORDER BY revision DESC, message_id DESC) = 1
), sums AS (
    SELECT l.document_key, count(*) AS line_count, sum(l.debit) AS debit, sum(l.credit) AS credit,
        bool_and(a.account_key IS NOT NULL) AS accounts_known
    FROM (SELECT document_key, company_key, unnest(entry_lines, max_depth := 2) FROM winners) l
    LEFT JOIN accounts a ON a.account_key = l.account_key AND a.company_key = l.company_key
    GROUP BY l.document_key
)
SELECT w.document_key, w.message_id, w.revision, coalesce(w.branch_key, s.branch_key) AS branch_key,
    coalesce(w.unit_key, if(w.entry_type = 'entry', NULL, s.unit_key)) AS unit_key,
    coalesce(line_count, 0) AS line_count, coalesce(debit, 0) AS debit, coalesce(credit, 0) AS credit,
    w.posting_date IS NOT NULL AND j.journal_key IS NOT NULL AND accounts_known IS TRUE AS is_valid
FROM winners w
LEFT JOIN sums USING (document_key)
LEFT JOIN (SELECT unnest(staff, max_depth := 2) FROM companies) s USING (user_key)
LEFT JOIN (SELECT company_key, unnest(journals, max_depth := 2) FROM companies) j
    ON j.company_key = w.company_key AND j.journal_key = w.journal_key
