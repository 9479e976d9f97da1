-- Monthly carrier scorecard: volume, delivered, on-time and failure shares, exact mean cost.
WITH f AS (SELECT DISTINCT shipment_id FROM delivery_events WHERE eventType = 'failed'),
s AS (
  SELECT s.*, f.shipment_id IS NOT NULL AS failed,
         CASE WHEN length(actual_delivery) = 10 AND regexp_full_match(actual_delivery, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(actual_delivery, '%Y-%m-%d')::DATE END AS actual
  FROM shipments s LEFT JOIN f ON f.shipment_id = s.shipment_id
  WHERE s.carrier IS NOT NULL
), g AS (
  SELECT carrier, date_trunc('month', shipment_date)::DATE AS month, count(*) AS n,
         count(*) FILTER (WHERE shipment_status = 'delivered') AS delivered,
         count(*) FILTER (WHERE shipment_status = 'delivered' AND estimated_delivery IS NOT NULL AND actual IS NOT NULL AND actual >= shipment_date) AS timed,
         count(*) FILTER (WHERE shipment_status = 'delivered' AND estimated_delivery IS NOT NULL AND actual IS NOT NULL AND actual >= shipment_date
                            AND actual <= estimated_delivery) AS on_time,
         count(*) FILTER (WHERE failed) AS failed,
         CAST(sum(shipment_cost) * 100 AS HUGEINT) AS cost, count(shipment_cost) AS cost_n
  FROM s GROUP BY 1, 2
)
SELECT carrier, month, n::BIGINT AS shipments,
       CAST((2 * 10000 * delivered::HUGEINT + n) // (2 * n) AS DOUBLE) / 100 AS delivered_pct,
       CASE WHEN timed > 0 THEN CAST((2 * 10000 * on_time::HUGEINT + timed) // (2 * timed) AS DOUBLE) / 100 END AS on_time_pct,
       CAST((2 * 10000 * failed::HUGEINT + n) // (2 * n) AS DOUBLE) / 100 AS failed_pct,
       CASE WHEN cost_n > 0 THEN sign(cost) * CAST((2 * abs(cost) * 100 + 100 * cost_n) // (2 * 100 * cost_n) AS DOUBLE) / 100 END AS avg_cost
FROM g ORDER BY carrier, month
