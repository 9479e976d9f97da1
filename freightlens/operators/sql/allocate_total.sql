-- 1,000,000 units split across warehouses by capacity: floor 1 each, largest remainders take the leftovers.
WITH w AS (SELECT warehouse_id, CAST(coalesce(capacitySqft, 0) AS HUGEINT) AS w FROM warehouses),
tot AS (SELECT count(*) AS n, sum(w) AS ws FROM w),
q AS (
  SELECT w.warehouse_id, (1000000 - tot.n) * w.w // tot.ws AS base, (1000000 - tot.n) * w.w % tot.ws AS rem, tot.n FROM w, tot
),
r AS (
  SELECT *, row_number() OVER (ORDER BY rem DESC, warehouse_id) AS rk, (1000000 - n) - sum(base) OVER () AS leftover FROM q
)
SELECT warehouse_id, CAST(1 + base + CASE WHEN rk <= leftover THEN 1 ELSE 0 END AS BIGINT) AS allocated FROM r
