-- Per warehouse: units and weight stored, weight per square foot and a utilisation flag.
WITH inv AS (
  SELECT i.warehouse_id, i.product_id, i.quantity_on_hand, p.weightKg
  FROM inventory i LEFT JOIN products p ON p.product_id = i.product_id
), per AS (
  SELECT warehouse_id, count(*) AS rows_all, count(quantity_on_hand) AS rows_known,
         count(DISTINCT CASE WHEN quantity_on_hand IS NOT NULL THEN product_id END) AS unique_products,
         sum(quantity_on_hand) AS total_units, sum(quantity_on_hand * weightKg) AS weight
  FROM inv GROUP BY 1
), j AS (
  SELECT w.*, coalesce(per.unique_products, 0) AS up, coalesce(per.total_units, 0) AS tu,
         CAST(coalesce(per.weight, 0) * 100 AS HUGEINT) AS wn, CAST(w.capacitySqft AS HUGEINT) * 100 AS wd,
         coalesce(per.weight, 0) AS wt
  FROM warehouses w LEFT JOIN per ON per.warehouse_id = w.warehouse_id
  WHERE per.rows_all IS NULL OR per.rows_known > 0
)
SELECT warehouse_id, warehouse_name, warehouse_type, country, capacitySqft,
       up::BIGINT AS unique_products, tu::BIGINT AS total_units, CAST(wt AS DOUBLE) AS total_weight_kg,
       CASE WHEN wd > 0 THEN sign(wn) * CAST((2 * abs(wn) * 10000 + wd) // (2 * wd) AS DOUBLE) / 10000 END AS weight_per_sqft,
       CASE WHEN wd = 0 THEN 'Normal' WHEN 2 * wn > wd THEN 'Over-utilized' WHEN 20 * wn < wd THEN 'Under-utilized' ELSE 'Normal' END AS utilization_flag
FROM j ORDER BY warehouse_type, CASE WHEN wd > 0 THEN CAST(wn AS DOUBLE) / CAST(wd AS DOUBLE) END DESC NULLS FIRST, warehouse_id
