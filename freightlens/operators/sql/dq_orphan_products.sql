-- Share of shipment lines whose product is not in the catalogue.
WITH c AS (
  SELECT count(*) AS total, count(*) FILTER (WHERE product_id NOT IN (SELECT product_id FROM products)) AS orphaned FROM shipment_items
)
SELECT 'Orphaned Product IDs in shipment_items' AS issue, total::BIGINT AS total_items, orphaned::BIGINT AS orphaned_count,
       CASE WHEN total > 0 THEN CAST((2 * 10000 * orphaned::HUGEINT + total) // (2 * total) AS DOUBLE) / 100 END AS orphaned_pct,
       '8-10%' AS target
FROM c
