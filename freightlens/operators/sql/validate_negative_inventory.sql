-- Negative stock quantities as a share of known quantities.
WITH c AS (SELECT count(*) FILTER (WHERE quantity_on_hand < 0) AS negative, count(quantity_on_hand) AS total FROM inventory)
SELECT negative::BIGINT AS negative_count, total::BIGINT AS total_with_qty,
       CASE WHEN total > 0 THEN CAST((2 * 10000 * negative::HUGEINT + total) // (2 * total) AS DOUBLE) / 100 END AS negative_pct, '~3%' AS target
FROM c
