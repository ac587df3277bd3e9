-- Every partner under itself and under each partner above it.
WITH RECURSIVE below (ancestor_id, partner_id, hops, is_root) AS (
    SELECT p.partner_id, p.partner_id, 0, above.partner_id IS NULL
    FROM partners p
    LEFT JOIN partners above ON above.partner_id = p.parent_id
    UNION ALL
    SELECT b.ancestor_id, p.partner_id, b.hops + 1, b.is_root
    FROM below b
    JOIN partners p ON p.parent_id = b.partner_id
)
SELECT ancestor_id, partner_id, hops, is_root
FROM below
