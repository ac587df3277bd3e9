-- The journal lines of the draft payments that have none yet.
WITH requested AS (
    FROM journal_entries ANTI JOIN journal_items USING (entry_id)
    WHERE entry_state = 'draft' AND payment_type IS NOT NULL AND payment_amount IS NOT NULL
), invoices AS (
    SELECT listed.entry_id, if(count(DISTINCT e.unit_key) = 1, max(e.unit_key), NULL) AS unit_key,
        list(e.branch_key ORDER BY place)[1] AS branch_key
    FROM (SELECT entry_id, unnest(invoice_ids) AS invoice_id, generate_subscripts(invoice_ids, 1) AS place
        FROM requested) listed
    JOIN journal_entries e ON e.entry_id = listed.invoice_id
    GROUP BY listed.entry_id
), payments AS (
    SELECT p.entry_id, j.default_account, p.destination_account, c.clearing_account, c.self_balanced,
        j.unit_key AS own_unit, coalesce(v.unit_key, j.unit_key) AS paid_unit,
        if(v.entry_id IS NULL, p.branch_key, v.branch_key) AS branch_key,
        if(p.payment_type = 'inbound', p.payment_amount, -p.payment_amount) AS received,
        (c.self_balanced AND own_unit IS DISTINCT FROM paid_unit AND received <> 0) IS TRUE AS clears
    FROM requested p
    JOIN companies c USING (company_key)
    LEFT JOIN (SELECT unnest(journals, max_depth := 2) FROM companies) j USING (journal_key)
    LEFT JOIN invoices v ON v.entry_id = p.entry_id
), accepted AS (
    FROM payments
    WHERE self_balanced IS NOT TRUE
        OR (own_unit IS NOT NULL AND paid_unit IS NOT NULL AND (NOT clears OR clearing_account IS NOT NULL))
)
SELECT entry_id, 'liquidity' AS line_kind, default_account AS account_key, own_unit AS unit_key, branch_key,
    received AS balance
FROM accepted
UNION ALL
SELECT entry_id, 'destination', destination_account, paid_unit, branch_key, -received FROM accepted
UNION ALL
SELECT entry_id, 'liquidity_clearing', clearing_account, own_unit, branch_key, -received
FROM accepted
WHERE clears
UNION ALL
SELECT entry_id, 'destination_clearing', clearing_account, paid_unit, branch_key, received
FROM accepted
WHERE clears
