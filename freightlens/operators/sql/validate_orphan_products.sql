-- Shipment lines naming unknown products, as a share of all lines.
WITH c AS (
  SELECT count(*) FILTER (WHERE p.product_id IS NULL) AS orphaned, count(*) AS total
  FROM shipment_items si LEFT JOIN (SELECT DISTINCT product_id FROM products) p ON p.product_id = si.product_id
)
SELECT orphaned::BIGINT AS orphaned_count, total::BIGINT AS total_items,
       CASE WHEN total > 0 THEN CAST((2 * 10000 * orphaned::HUGEINT + total) // (2 * total) AS DOUBLE) / 100 END AS orphaned_pct, '8-10%' AS target
FROM c
