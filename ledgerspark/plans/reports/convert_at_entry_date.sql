-- Foreign amounts at the rates of their posting date. Rates and cents are integers, for an exact division.
WITH rates AS (
    SELECT company_key, currency, rate_date, (rate::DECIMAL(38, 10) * 10000000000)::HUGEINT AS rate
    FROM (SELECT company_key, unnest(rates, max_depth := 2) FROM companies)
    WHERE rate > 0
), rated AS (
    SELECT i.item_id, i.currency, own.rate_date, i.balance,
        (i.amount_currency::DECIMAL(38, 2) * 100)::HUGEINT * coalesce(home.rate, 10000000000) AS dividend,
        coalesce(own.rate, 10000000000) AS divisor,
        (sign(dividend) * ((2 * abs(dividend) + divisor) // (2 * divisor)))::DECIMAL(18, 0) * 0.01 AS converted
    FROM journal_items i
    JOIN companies c ON c.company_key = i.company_key
    ASOF LEFT JOIN rates own
        ON own.company_key = i.company_key AND own.currency = i.currency AND i.posting_date >= own.rate_date
    ASOF LEFT JOIN rates home
        ON home.company_key = i.company_key AND home.currency = c.currency AND i.posting_date >= home.rate_date
    WHERE i.currency <> c.currency AND i.amount_currency IS NOT NULL
)
SELECT item_id, currency, rate_date, greatest(converted, 0) AS debit, greatest(-converted, 0) AS credit,
    converted - balance AS difference
FROM rated
