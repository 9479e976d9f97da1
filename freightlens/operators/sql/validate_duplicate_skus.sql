-- SKU values held by more than one row, as a share of distinct SKU values.
WITH per AS (SELECT sku, count(*) AS c FROM products WHERE sku IS NOT NULL GROUP BY 1),
c AS (SELECT count(*) FILTER (WHERE c > 1) AS dup, count(*) AS total FROM per)
SELECT dup::BIGINT AS duplicate_sku_count, total::BIGINT AS total_distinct_skus,
       CASE WHEN total > 0 THEN CAST((2 * 10000 * dup::HUGEINT + total) // (2 * total) AS DOUBLE) / 100 END AS duplicate_pct, '~2%' AS target
FROM c
