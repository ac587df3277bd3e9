-- Each company's report lines for the second quarters of 2024 and 2023.
WITH RECURSIVE lines AS (
    SELECT company_key, unnest(report_lines, max_depth := 2) FROM companies
), reach (source_key, line_key, parent_key, factor) AS (
    SELECT line_key, line_key, parent_key, line_sign FROM lines
    UNION ALL
    SELECT r.source_key, l.line_key, l.parent_key, r.factor * l.line_sign
    FROM reach r
    JOIN lines l ON l.line_key = r.parent_key
), selected AS (
    SELECT DISTINCT l.line_key, a.account_key
    FROM (SELECT company_key, line_key, unnest(code_prefixes) AS code_prefix FROM lines) l
    JOIN accounts a ON a.company_key = l.company_key AND starts_with(a.account_code, l.code_prefix)
), received AS (
    SELECT r.line_key, year(i.posting_date) AS posting_year,
        r.factor * round(i.balance::DECIMAL(38, 2) * coalesce(c.report_rate, 1), 2) AS balance
    FROM journal_items i
    JOIN journal_entries e USING (entry_id)
    JOIN companies c ON c.company_key = i.company_key
    JOIN selected s USING (account_key)
    JOIN reach r ON r.source_key = s.line_key
    WHERE e.entry_state = 'posted' AND i.branch_key IS NOT NULL AND i.unit_key IS NOT NULL
        AND quarter(i.posting_date) = 2
), depths AS (
    SELECT source_key AS line_key, (count(*) - 1)::INTEGER AS line_depth FROM reach GROUP BY source_key
)
SELECT company_key, line_key, title, line_depth, sum(if(posting_year = 2024, balance, 0)) AS amount,
    sum(if(posting_year = 2023, balance, 0)) AS comparison_amount
FROM lines
JOIN depths USING (line_key)
LEFT JOIN received USING (line_key)
GROUP BY ALL
