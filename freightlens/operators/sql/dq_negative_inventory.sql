-- Share of known stock quantities below zero.
WITH c AS (
  SELECT count(quantity_on_hand) AS total, count(*) FILTER (WHERE quantity_on_hand < 0) AS negative FROM inventory
)
SELECT 'Negative Inventory' AS issue, total::BIGINT AS total_records, negative::BIGINT AS negative_count,
       CASE WHEN total > 0 THEN CAST((2 * 10000 * negative::HUGEINT + total) // (2 * total) AS DOUBLE) / 100 END AS negative_pct,
       '~3%' AS target
FROM c
