-- The counterparts and write-offs of the bank lines, valued in the company's currency.
WITH rates AS (
    -- Rates and cents are integers, for an exact division.
    SELECT company_key, currency, rate_date, (rate::DECIMAL(38, 10) * 10000000000)::HUGEINT AS rate
    FROM (SELECT company_key, unnest(rates, max_depth := 2) FROM companies)
    WHERE rate > 0
), listed AS (
    SELECT *, generate_subscripts(proposals, 1)::INTEGER AS line_no, unnest(proposals, max_depth := 2)
    FROM (SELECT DISTINCT * FROM bank_lines)
), proposed AS (
    SELECT b.bank_line_id, b.line_no, b.match_kind, b.item_id, b.company_key, b.value_date,
        c.currency AS home, coalesce(j.currency, home) AS stated, coalesce(b.currency, stated) AS transacted,
        coalesce(b.debit, 0) - coalesce(b.credit, 0) AS given,
        b.currency IS NOT NULL AND b.amount <> 0 AND coalesce(b.amount_currency, 0) <> 0 AS has_ratio,
        (given::DECIMAL(38, 2) * 100)::HUGEINT
            * if(has_ratio, (b.amount::DECIMAL(38, 2) * 100)::HUGEINT * sign(b.amount_currency), 1) AS above,
        if(has_ratio, (abs(b.amount_currency)::DECIMAL(38, 2) * 100)::HUGEINT, 1) AS below,
        if(has_ratio, stated, transacted) AS source
    FROM listed b
    JOIN companies c USING (company_key)
    LEFT JOIN (SELECT unnest(journals, max_depth := 2) FROM companies) j USING (journal_key)
), valued AS (
    SELECT p.*, above * coalesce(target.rate, 10000000000) AS dividend,
        below * coalesce(origin.rate, 10000000000) AS divisor,
        (sign(dividend) * ((2 * abs(dividend) + divisor) // (2 * divisor)))::DECIMAL(38, 0) * 0.01 AS converted,
        if(transacted = home, given, converted)::DECIMAL(18, 2) AS booked
    FROM proposed p
    ASOF LEFT JOIN rates origin
        ON origin.company_key = p.company_key AND origin.currency = p.source AND p.value_date >= origin.rate_date
    ASOF LEFT JOIN rates target
        ON target.company_key = p.company_key AND target.currency = p.home AND p.value_date >= target.rate_date
)
SELECT bank_line_id, line_no, booked AS balance,
    CASE WHEN transacted <> home THEN transacted WHEN stated <> home THEN stated END AS currency,
    CASE WHEN transacted <> home THEN given
        WHEN stated <> home AND has_ratio
            THEN (sign(above) * ((2 * abs(above) + below) // (2 * below)))::DECIMAL(38, 0) * 0.01
    END::DECIMAL(18, 2) AS amount_currency
FROM valued
WHERE match_kind IN ('counterpart', 'write_off')
