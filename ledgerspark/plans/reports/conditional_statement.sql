-- Each company's tax return for the second quarter of 2024, over all items and over those whose tax is due.
WITH counted AS (
    SELECT i.company_key, i.tax_exigible, round(i.balance::DECIMAL(38, 2) * coalesce(c.report_rate, 1), 2) AS balance,
        e.entry_type IN ('out_invoice', 'out_refund') AS sale, e.entry_type IN ('in_invoice', 'in_refund') AS purchase,
        coalesce(len(i.tax_keys), 0) > 0 AS taxed, i.tax_line_key IS NOT NULL AS tax,
        a.account_class = 'income' AS income, i.currency <> c.currency AS abroad,
        starts_with(i.product_category, 'goods/') AS goods
    FROM journal_items i
    JOIN journal_entries e USING (entry_id)
    JOIN companies c ON c.company_key = i.company_key
    LEFT JOIN accounts a USING (account_key)
    WHERE e.entry_state = 'posted' AND i.branch_key IS NOT NULL AND i.unit_key IS NOT NULL
        AND i.posting_date BETWEEN DATE '2024-04-01' AND DATE '2024-06-30'
), shares AS (
    SELECT company_key, tax_exigible, unnest([
        {line_key: 'taxed_sales', share: if(sale AND taxed, -balance, 0)},
        {line_key: 'untaxed_income', share: if(income AND NOT taxed, -balance, 0)},
        {line_key: 'foreign_income', share: if(income AND abroad, -balance, 0)},
        {line_key: 'output_tax', share: if(sale AND tax, -balance, 0)},
        {line_key: 'taxed_purchases', share: if(purchase AND taxed, balance, 0)},
        {line_key: 'goods_bought', share: if(purchase AND goods, balance, 0)},
        {line_key: 'input_tax', share: if(purchase AND tax, balance, 0)},
        {line_key: 'tax_payable', share: if((sale OR purchase) AND tax, -balance, 0)}
    ], recursive := true)
    FROM companies
    LEFT JOIN counted USING (company_key)
)
SELECT company_key, line_key, sum(share) AS amount, sum(if(tax_exigible, share, 0)) AS exigible_amount
FROM shares
GROUP BY ALL
