-- Average capacity, units and weight stored per warehouse type, over known products.
WITH per AS (
  SELECT i.warehouse_id, sum(i.quantity_on_hand) AS units, sum(i.quantity_on_hand * p.weightKg) AS weight
  FROM inventory i JOIN products p ON p.product_id = i.product_id
  WHERE i.quantity_on_hand IS NOT NULL GROUP BY 1
), g AS (
  SELECT w.warehouse_type, count(*) AS n, sum(w.capacitySqft)::HUGEINT AS cap, sum(coalesce(per.units, 0))::HUGEINT AS units,
         CAST(sum(coalesce(per.weight, 0)) * 100 AS HUGEINT) AS weight
  FROM warehouses w LEFT JOIN per ON per.warehouse_id = w.warehouse_id GROUP BY 1
)
SELECT warehouse_type, n::BIGINT AS warehouse_count,
       sign(cap) * CAST((2 * abs(cap) + n) // (2 * n) AS DOUBLE) AS avg_capacity_sqft,
       sign(units) * CAST((2 * abs(units) + n) // (2 * n) AS DOUBLE) AS avg_units_stored,
       sign(weight) * CAST((2 * abs(weight) * 100 + 100 * n) // (2 * 100 * n) AS DOUBLE) / 100 AS avg_weight_stored
FROM g ORDER BY warehouse_type
