-- Base and tax amounts of the second quarter of 2024 per sale or purchase journal and tax.
WITH counted AS (
    SELECT i.journal_key, i.tax_keys, i.tax_line_key,
        round(i.balance::DECIMAL(38, 2) * coalesce(c.report_rate, 1), 2) AS balance
    FROM journal_items i
    JOIN journal_entries e USING (entry_id)
    JOIN companies c ON c.company_key = i.company_key
    JOIN (SELECT unnest(journals, max_depth := 2) FROM companies) j ON j.journal_key = i.journal_key
    WHERE e.entry_state = 'posted' AND i.branch_key IS NOT NULL AND i.unit_key IS NOT NULL
        AND i.posting_date BETWEEN DATE '2024-04-01' AND DATE '2024-06-30'
        AND j.journal_type IN ('sale', 'purchase')
), shares (journal_key, tax_key, base, tax) AS (
    SELECT journal_key, unnest(tax_keys), balance, 0 FROM counted
    UNION ALL
    SELECT journal_key, tax_line_key, 0, balance FROM counted WHERE tax_line_key IS NOT NULL
)
SELECT journal_key, tax_key, sum(base) AS base_amount, sum(tax) AS tax_amount
FROM shares
GROUP BY ALL
