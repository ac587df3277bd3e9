-- The items tagged grant or pilot, themselves or through their cost centre.
WITH tested AS (
    SELECT i.item_id, i.analytic_key, i.account_key, i.balance,
        list_has_any(i.tag_keys, ['grant', 'pilot']) AS on_item,
        list_has_any(a.tag_keys, ['grant', 'pilot']) AS on_centre
    FROM journal_items i
    LEFT JOIN (SELECT unnest(analytic_accounts, max_depth := 2) FROM companies) a USING (analytic_key)
)
SELECT item_id, analytic_key, account_key, balance,
    CASE WHEN on_item AND on_centre THEN 'both' WHEN on_item THEN 'item' ELSE 'analytic_account' END AS matched_on
FROM tested
WHERE on_item OR on_centre
