-- Exact mean costs and mean gaps between cost records, by carrier and route type.
WITH k AS (
  SELECT s.carrier, CASE WHEN wo.country <> wd.country THEN 'Cross-Border' ELSE 'Domestic' END AS route_type,
         s.shipment_cost, s.total_cost, s.cost_amount
  FROM shipments s
  JOIN warehouses wo ON wo.warehouse_id = s.origin_warehouse_id
  JOIN warehouses wd ON wd.warehouse_id = s.dest_warehouse_id
  WHERE s.carrier IS NOT NULL AND s.shipment_cost IS NOT NULL
), g AS (
  SELECT carrier, route_type, count(*) AS n,
         CAST(sum(shipment_cost) * 100 AS HUGEINT) AS sc, CAST(sum(total_cost) * 100 AS HUGEINT) AS tc, count(total_cost) AS ntc,
         CAST(sum(cost_amount) * 100 AS HUGEINT) AS ca, count(cost_amount) AS nca,
         CAST(sum(abs(shipment_cost - total_cost)) * 100 AS HUGEINT) AS gt, CAST(sum(abs(shipment_cost - cost_amount)) * 100 AS HUGEINT) AS ga
  FROM k GROUP BY 1, 2
)
SELECT carrier, route_type, n::BIGINT AS shipment_count,
       CASE WHEN n > 0 THEN sign(sc) * CAST((2 * abs(sc) * 100 + 100 * n) // (2 * 100 * n) AS DOUBLE) / 100 END AS avg_shipment_cost,
       CASE WHEN ntc > 0 THEN sign(tc) * CAST((2 * abs(tc) * 100 + 100 * ntc) // (2 * 100 * ntc) AS DOUBLE) / 100 END AS avg_total_cost,
       CASE WHEN nca > 0 THEN sign(ca) * CAST((2 * abs(ca) * 100 + 100 * nca) // (2 * 100 * nca) AS DOUBLE) / 100 END AS avg_cost_amount,
       CASE WHEN ntc > 0 THEN CAST((2 * gt * 100 + 100 * ntc) // (2 * 100 * ntc) AS DOUBLE) / 100 END AS avg_diff_cost_vs_total,
       CASE WHEN nca > 0 THEN CAST((2 * ga * 100 + 100 * nca) // (2 * 100 * nca) AS DOUBLE) / 100 END AS avg_diff_cost_vs_amount
FROM g ORDER BY carrier, route_type
