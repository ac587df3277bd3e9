-- The payables that were open on 30 June 2024, each in its age bucket.
WITH rates AS (
    -- Rates and cents are integers, for an exact division.
    SELECT company_key, currency, (arg_max(rate, rate_date)::DECIMAL(38, 10) * 10000000000)::HUGEINT AS rate
    FROM (SELECT company_key, unnest(rates, max_depth := 2) FROM companies) listed
    WHERE listed.rate > 0 AND rate_date <= DATE '2024-06-30'
    GROUP BY company_key, currency
), effects (item_id, max_date, effect, foreign_effect, currency) AS (
    SELECT debit_item_id, max_date, -amount, -debit_amount_currency, debit_currency FROM settlements
    UNION ALL
    SELECT credit_item_id, max_date, amount, credit_amount_currency, credit_currency FROM settlements
), settled AS (
    SELECT item_id, sum(effect) AS effect, sum(foreign_effect) AS foreign_effect,
        bool_or(s.currency IS DISTINCT FROM i.currency) AS is_mixed
    FROM effects s
    JOIN journal_items i USING (item_id)
    WHERE max_date <= DATE '2024-06-30'
    GROUP BY item_id
), aged AS (
    SELECT i.*, e.entry_name, a.account_code, coalesce(i.maturity_date, i.posting_date) AS due_date,
        least(greatest(ceil((DATE '2024-06-30' - due_date) / 30), 0), 5) AS bucket,
        i.currency <> c.currency AND is_mixed IS NOT TRUE AS is_foreign,
        if(is_foreign, coalesce(i.amount_currency, 0) + coalesce(foreign_effect, 0),
            i.balance + coalesce(effect, 0)) AS residual,
        (residual * 100)::HUGEINT * coalesce(home.rate, 10000000000) AS dividend,
        coalesce(own.rate, 10000000000) AS divisor,
        (sign(dividend) * ((2 * abs(dividend) + divisor) // (2 * divisor)))::DECIMAL(38, 0) * 0.01 AS revalued,
        -if(is_foreign, revalued, round(residual * coalesce(c.report_rate, 1), 2))::DECIMAL(18, 2) AS owed
    FROM journal_items i
    JOIN journal_entries e USING (entry_id)
    JOIN accounts a USING (account_key)
    JOIN companies c ON c.company_key = i.company_key
    LEFT JOIN settled USING (item_id)
    LEFT JOIN rates own ON own.company_key = i.company_key AND own.currency = i.currency
    LEFT JOIN rates home ON home.company_key = i.company_key AND home.currency = c.currency
    WHERE e.entry_state = 'posted' AND i.branch_key IS NOT NULL AND i.unit_key IS NOT NULL
        AND i.partner_id IS NOT NULL AND a.internal_type = 'payable' AND i.posting_date <= DATE '2024-06-30'
)
SELECT item_id, partner_id, coalesce(trust, 'normal') AS trust, entry_name, j.journal_code, account_code,
    coalesce(aged.currency, j.currency) AS currency, due_date, expected_pay_date,
    if(bucket = 0, owed, 0) AS period0, if(bucket = 1, owed, 0) AS period1,
    if(bucket = 2, owed, 0) AS period2, if(bucket = 3, owed, 0) AS period3,
    if(bucket = 4, owed, 0) AS period4, if(bucket = 5, owed, 0) AS period5
FROM aged
LEFT JOIN (SELECT partner_id, unnest(trusts, max_depth := 2) FROM partners) USING (partner_id, company_key)
LEFT JOIN (SELECT unnest(journals, max_depth := 2) FROM companies) j USING (journal_key)
WHERE residual <> 0
