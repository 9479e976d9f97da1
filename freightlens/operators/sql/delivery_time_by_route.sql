-- Delivery days by carrier, route type and region pair, one row per order link.
WITH s AS (
  SELECT shipment_id, origin_warehouse_id, dest_warehouse_id, carrier, shipment_date,
         CASE WHEN length(actual_delivery) = 10 AND regexp_full_match(actual_delivery, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(actual_delivery, '%Y-%m-%d')::DATE END AS actual
  FROM shipments WHERE shipment_status = 'delivered' AND carrier IS NOT NULL
), j AS (
  SELECT s.carrier,
         CASE WHEN wo.country <> wd.country THEN 'Cross-Border' ELSE 'Domestic' END AS route_type,
         wo.region AS origin_region, wd.region AS dest_region,
         date_diff('day', s.shipment_date, s.actual) AS days
  FROM s
  JOIN warehouses wo ON wo.warehouse_id = s.origin_warehouse_id
  JOIN warehouses wd ON wd.warehouse_id = s.dest_warehouse_id
  JOIN order_shipments os ON os.shipment_id = s.shipment_id
  WHERE s.actual IS NOT NULL AND s.actual >= s.shipment_date
), g AS (
  SELECT carrier, route_type, origin_region, dest_region, count(*) AS n, sum(days) AS total,
         list_sort(list(days)) AS xs, min(days) AS min_days, max(days) AS max_days
  FROM j GROUP BY 1, 2, 3, 4
)
SELECT carrier, route_type, origin_region, dest_region, n::BIGINT AS shipment_count,
       CAST((2 * 10 * total::HUGEINT + n) // (2 * n) AS DOUBLE) / 10 AS avg_delivery_days,
       CAST((2 * 10 * (xs[(n - 1) // 2 + 1] + xs[(n - 1) // 2 + 1 + CASE WHEN (n - 1) % 2 > 0 THEN 1 ELSE 0 END])::HUGEINT + 2)
            // (2 * 2) AS DOUBLE) / 10 AS median_delivery_days,
       min_days::INTEGER AS min_days, max_days::INTEGER AS max_days
FROM g ORDER BY carrier, route_type, avg_delivery_days, origin_region, dest_region
