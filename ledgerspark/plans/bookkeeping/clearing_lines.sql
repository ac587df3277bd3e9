-- The inter-unit clearing lines that draft and posted entries lack.
WITH per_unit AS (
    SELECT entry_id, unit_key, sum(balance) AS balance, count(unit_key) OVER (PARTITION BY entry_id) AS unit_count
    FROM journal_items
    GROUP BY entry_id, unit_key
)
SELECT entry_id, p.unit_key, c.clearing_account AS account_key, e.journal_key, e.posting_date, e.partner_id,
    e.branch_key, greatest(-balance, 0)::DECIMAL(18, 2) AS debit, greatest(balance, 0)::DECIMAL(18, 2) AS credit
FROM per_unit p
JOIN journal_entries e USING (entry_id)
JOIN companies c USING (company_key)
WHERE e.entry_state IN ('draft', 'posted') AND c.self_balanced AND c.clearing_account IS NOT NULL
    AND unit_count >= 2 AND balance <> 0
