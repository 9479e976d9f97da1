-- Interpolated percentiles, maximum and mean of the number of orders per customer id.
WITH per AS (
  SELECT customer_id, count(*) AS c FROM customer_orders GROUP BY 1
), g AS (
  SELECT count(*) AS n, sum(c)::HUGEINT AS total, max(c) AS mx, list_sort(list(c)) AS xs FROM per
), q AS (
  SELECT *, n - 1 AS m FROM g
)
SELECT
  CAST((2 * 10 * (xs[(50 * m) // 100 + 1] * 100 + ((50 * m) % 100) * (xs[(50 * m) // 100 + 1 + CASE WHEN (50 * m) % 100 > 0 THEN 1 ELSE 0 END] - xs[(50 * m) // 100 + 1]))::HUGEINT + 100) // 200 AS DOUBLE) / 10 AS p50_orders,
  CAST((2 * 10 * (xs[(75 * m) // 100 + 1] * 100 + ((75 * m) % 100) * (xs[(75 * m) // 100 + 1 + CASE WHEN (75 * m) % 100 > 0 THEN 1 ELSE 0 END] - xs[(75 * m) // 100 + 1]))::HUGEINT + 100) // 200 AS DOUBLE) / 10 AS p75_orders,
  CAST((2 * 10 * (xs[(90 * m) // 100 + 1] * 100 + ((90 * m) % 100) * (xs[(90 * m) // 100 + 1 + CASE WHEN (90 * m) % 100 > 0 THEN 1 ELSE 0 END] - xs[(90 * m) // 100 + 1]))::HUGEINT + 100) // 200 AS DOUBLE) / 10 AS p90_orders,
  CAST((2 * 10 * (xs[(95 * m) // 100 + 1] * 100 + ((95 * m) % 100) * (xs[(95 * m) // 100 + 1 + CASE WHEN (95 * m) % 100 > 0 THEN 1 ELSE 0 END] - xs[(95 * m) // 100 + 1]))::HUGEINT + 100) // 200 AS DOUBLE) / 10 AS p95_orders,
  CAST((2 * 10 * (xs[(99 * m) // 100 + 1] * 100 + ((99 * m) % 100) * (xs[(99 * m) // 100 + 1 + CASE WHEN (99 * m) % 100 > 0 THEN 1 ELSE 0 END] - xs[(99 * m) // 100 + 1]))::HUGEINT + 100) // 200 AS DOUBLE) / 10 AS p99_orders,
  mx::BIGINT AS max_orders,
  CAST((2 * 10 * total + n) // (2 * n) AS DOUBLE) / 10 AS avg_orders
FROM q
