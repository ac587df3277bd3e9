-- The items that chains of settlements link, each under the smallest item id that it can reach.
WITH RECURSIVE sides (item_id, other_id, effect, max_date) AS (
    SELECT debit_item_id, credit_item_id, -amount, max_date FROM settlements
    UNION ALL
    SELECT credit_item_id, debit_item_id, amount, max_date FROM settlements
), reached (item_id, origin_id) AS (
    SELECT item_id, item_id FROM sides GROUP BY item_id HAVING item_id <= min(other_id)
    UNION
    SELECT other_id, origin_id FROM reached JOIN sides USING (item_id) WHERE other_id > origin_id
), members AS (
    SELECT item_id, min(origin_id) AS matching_id FROM reached GROUP BY item_id
), standing AS (
    SELECT item_id, any_value(balance) + sum(effect) AS residual, max(max_date) AS max_date
    FROM sides
    LEFT JOIN journal_items USING (item_id)
    GROUP BY item_id
)
SELECT item_id, matching_id, count(*) OVER linked AS group_size,
    bool_and((residual = 0) IS TRUE) OVER linked AS is_full, max(max_date) OVER linked AS last_settled_date
FROM members
JOIN standing USING (item_id)
WINDOW linked AS (PARTITION BY matching_id)
