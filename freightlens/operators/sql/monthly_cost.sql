-- Monthly count, exact mean, interpolated median and sum of shipment cost.
WITH c AS (
  SELECT date_trunc('month', shipment_date)::DATE AS month, CAST(shipment_cost * 100 AS HUGEINT) AS cents, shipment_cost
  FROM shipments WHERE shipment_cost IS NOT NULL
), g AS (
  SELECT month, count(*) AS n, sum(cents) AS total, list_sort(list(cents)) AS xs, sum(shipment_cost) AS total_sum FROM c GROUP BY 1
)
SELECT month, n::BIGINT AS shipment_count,
       sign(total) * CAST((2 * abs(total) * 100 + 100 * n) // (2 * 100 * n) AS DOUBLE) / 100 AS avg_cost,
       sign(xs[(n - 1) // 2 + 1] + xs[(n - 1) // 2 + 1 + CASE WHEN (n - 1) % 2 > 0 THEN 1 ELSE 0 END])
         * CAST((2 * abs(xs[(n - 1) // 2 + 1] + xs[(n - 1) // 2 + 1 + CASE WHEN (n - 1) % 2 > 0 THEN 1 ELSE 0 END]) * 100 + 200)
                // (2 * 200) AS DOUBLE) / 100 AS median_cost,
       CAST(total_sum AS DECIMAL(22, 2)) AS total_cost_sum
FROM g ORDER BY month
