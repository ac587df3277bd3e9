-- The entry that each accepted bank line makes, in the currency of its transaction.
WITH listed AS (
    SELECT *, generate_subscripts(proposals, 1)::INTEGER AS line_no, unnest(proposals, max_depth := 2)
    FROM (SELECT DISTINCT * FROM bank_lines ANTI JOIN journal_items USING (bank_line_id))
), accepted AS (
    SELECT b.bank_line_id, b.line_no, b.match_kind, b.partner_id AS line_partner, b.branch_key, j.default_account,
        if(b.match_kind = 'counterpart', i.account_key, b.account_key) AS account_key,
        if(b.match_kind = 'counterpart', coalesce(i.partner_id, b.partner_id), b.partner_id) AS partner_id,
        coalesce(b.currency, j.currency, c.currency) AS currency,
        coalesce(b.debit, 0) - coalesce(b.credit, 0) AS balance
    FROM listed b
    JOIN companies c USING (company_key)
    LEFT JOIN (SELECT unnest(journals, max_depth := 2) FROM companies) j USING (journal_key)
    LEFT JOIN journal_items i ON i.item_id = b.item_id
    QUALIFY NOT bool_or(CASE b.match_kind
        WHEN 'payment' THEN i.item_id IS NULL OR i.bank_line_id IS NOT NULL
        WHEN 'counterpart' THEN i.item_id IS NULL OR i.reconciled IS TRUE
        ELSE false END) OVER (PARTITION BY b.bank_line_id)
), booked AS (
    FROM accepted WHERE match_kind IN ('counterpart', 'write_off')
)
SELECT bank_line_id, line_no, match_kind AS line_kind, account_key, partner_id, branch_key, currency,
    balance::DECIMAL(18, 2) AS balance
FROM booked
UNION ALL
SELECT bank_line_id, 0, 'bank', default_account, line_partner, branch_key, currency, -sum(balance)::DECIMAL(18, 2)
FROM booked
GROUP BY bank_line_id, default_account, line_partner, branch_key, currency
