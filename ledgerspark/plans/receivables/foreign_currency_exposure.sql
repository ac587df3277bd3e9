-- Open foreign amounts on 30 June 2024. Rates and cents are integers, for an exact division.
WITH rates AS (
    SELECT company_key, currency, (arg_max(rate, rate_date)::DECIMAL(38, 10) * 10000000000)::HUGEINT AS rate
    FROM (SELECT company_key, unnest(rates, max_depth := 2) FROM companies) listed
    WHERE listed.rate > 0 AND rate_date <= DATE '2024-06-30'
    GROUP BY company_key, currency
), effects (item_id, max_date, effect, foreign_effect, currency) AS (
    SELECT debit_item_id, max_date, -amount, -debit_amount_currency, debit_currency FROM settlements
    UNION ALL
    SELECT credit_item_id, max_date, amount, credit_amount_currency, credit_currency FROM settlements
), standing AS (
    SELECT i.item_id, i.company_key, i.branch_key, i.currency, c.currency AS company_currency,
        any_value(i.balance) + coalesce(sum(s.effect), 0) AS residual,
        coalesce(any_value(i.amount_currency), 0) + coalesce(sum(s.foreign_effect), 0) AS foreign_residual
    FROM journal_items i
    JOIN journal_entries e USING (entry_id)
    JOIN accounts a USING (account_key)
    JOIN companies c ON c.company_key = i.company_key
    LEFT JOIN effects s ON s.item_id = i.item_id AND s.max_date <= DATE '2024-06-30'
    WHERE e.entry_state = 'posted' AND a.internal_type IN ('receivable', 'payable')
        AND i.posting_date <= DATE '2024-06-30' AND i.currency <> c.currency
    GROUP BY 1, 2, 3, 4, 5
    HAVING bool_and(s.item_id IS NULL OR s.currency IS NOT DISTINCT FROM i.currency)
), rated AS (
    SELECT s.*, (foreign_residual * 100)::HUGEINT * coalesce(home.rate, 10000000000) AS dividend,
        coalesce(own.rate, 10000000000) AS divisor,
        (sign(dividend) * ((2 * abs(dividend) + divisor) // (2 * divisor)))::DECIMAL(18, 0) * 0.01 AS revalued
    FROM standing s
    LEFT JOIN rates own ON own.company_key = s.company_key AND own.currency = s.currency
    LEFT JOIN rates home ON home.company_key = s.company_key AND home.currency = s.company_currency
    WHERE foreign_residual <> 0
)
SELECT company_key, branch_key, currency, count(*) AS item_count, sum(foreign_residual) AS foreign_amount,
    sum(residual) AS booked_amount, sum(revalued) AS revalued_amount, sum(revalued - residual) AS unrealized_gain
FROM rated
GROUP BY ALL
