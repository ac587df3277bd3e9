-- Each unit's monthly movement and position on the clearing account.
WITH months AS (
    SELECT i.company_key, i.unit_key, date_trunc('month', i.posting_date)::DATE AS month_start,
        sum(i.balance) AS movement
    FROM journal_items i
    JOIN journal_entries e USING (entry_id)
    JOIN companies c ON c.company_key = i.company_key AND c.clearing_account = i.account_key
    WHERE e.entry_state = 'posted'
    GROUP BY ALL
)
SELECT m.company_key, m.unit_key, m.month_start, m.movement,
    sum(so_far.movement) FILTER (so_far.unit_key IS NOT DISTINCT FROM m.unit_key) AS closing_position,
    sum(so_far.movement) AS company_gap
FROM months m
JOIN months so_far ON so_far.company_key = m.company_key AND so_far.month_start <= m.month_start
GROUP BY m.company_key, m.unit_key, m.month_start, m.movement
