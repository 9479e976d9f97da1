-- Shipments without any tracking event, as a share of all shipments.
WITH c AS (
  SELECT count(*) FILTER (WHERE e.shipment_id IS NULL) AS missing, count(*) AS total
  FROM shipments s LEFT JOIN (SELECT DISTINCT shipment_id FROM delivery_events) e ON e.shipment_id = s.shipment_id
)
SELECT missing::BIGINT AS missing_count, total::BIGINT AS total_shipments,
       CASE WHEN total > 0 THEN CAST((2 * 10000 * missing::HUGEINT + total) // (2 * total) AS DOUBLE) / 100 END AS missing_pct, '~15%' AS target
FROM c
