-- Distinct delay-bearing events by reason and route type, with their share.
WITH e AS (
  SELECT DISTINCT ON (event_id) event_id, shipment_id, delay_reason FROM delivery_events
), k AS (
  SELECT e.delay_reason, CASE WHEN wo.country <> wd.country THEN 'Cross-Border' ELSE 'Domestic' END AS route_type
  FROM e
  JOIN shipments s ON s.shipment_id = e.shipment_id
  JOIN warehouses wo ON wo.warehouse_id = s.origin_warehouse_id
  JOIN warehouses wd ON wd.warehouse_id = s.dest_warehouse_id
  WHERE e.delay_reason IS NOT NULL AND e.delay_reason <> 'none'
), g AS (
  SELECT delay_reason, route_type, count(*) AS event_count FROM k GROUP BY 1, 2
)
SELECT delay_reason, route_type, event_count::BIGINT AS event_count,
       CAST((2 * 10000 * event_count::HUGEINT + sum(event_count) OVER ()) // (2 * sum(event_count) OVER ()) AS DOUBLE) / 100 AS pct_of_total
FROM g ORDER BY event_count DESC, delay_reason, route_type
