-- Share of each month's shipments with at least one real delay reason.
WITH d AS (
  SELECT DISTINCT shipment_id FROM delivery_events WHERE delay_reason IS NOT NULL AND delay_reason <> 'none'
), g AS (
  SELECT date_trunc('month', s.shipment_date)::DATE AS month, count(*) AS total_shipments, count(d.shipment_id) AS delayed_shipments
  FROM shipments s LEFT JOIN d ON d.shipment_id = s.shipment_id GROUP BY 1
)
SELECT month, total_shipments::BIGINT AS total_shipments, delayed_shipments::BIGINT AS delayed_shipments,
       CAST((2 * 10000 * delayed_shipments::HUGEINT + total_shipments) // (2 * total_shipments) AS DOUBLE) / 100 AS delay_pct
FROM g ORDER BY month
