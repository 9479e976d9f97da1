-- Surplus product rows beyond one per distinct SKU.
WITH c AS (SELECT count(*) AS total, count(*) - count(DISTINCT sku) AS dup FROM products)
SELECT 'Duplicate SKUs' AS issue, total::BIGINT AS total_products, dup::BIGINT AS duplicate_sku_count,
       CASE WHEN total > 0 THEN CAST((2 * 10000 * dup::HUGEINT + total) // (2 * total) AS DOUBLE) / 100 END AS duplicate_pct,
       '2%' AS target
FROM c
