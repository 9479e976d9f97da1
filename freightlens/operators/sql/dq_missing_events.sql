-- Share of shipments without any tracking event.
WITH c AS (
  SELECT count(*) AS total,
         count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM delivery_events e WHERE e.shipment_id = s.shipment_id)) AS missing
  FROM shipments s
)
SELECT 'Shipments Missing Delivery Events' AS issue, total::BIGINT AS total_shipments, missing::BIGINT AS missing_count,
       CASE WHEN total > 0 THEN CAST((2 * 10000 * missing::HUGEINT + total) // (2 * total) AS DOUBLE) / 100 END AS missing_pct,
       '15%' AS target
FROM c
