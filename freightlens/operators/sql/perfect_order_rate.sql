WITH wanted AS (
  SELECT order_id, order_date, try_cast(requested_delivery_date AS DATE) AS due
  FROM customer_orders
  WHERE order_status = 'delivered' AND regexp_full_match(requested_delivery_date, '\d{4}-\d\d-\d\d')
),
trips AS (
  SELECT shipment_id, shipment_date, coalesce(shipment_status = 'delivered', false) AS arrived,
         CASE WHEN regexp_full_match(actual_delivery, '\d{4}-\d\d-\d\d') THEN try_cast(actual_delivery AS DATE) END AS actual,
         shipment_id IN (SELECT shipment_id FROM shipment_items WHERE conditionOnArrival IN ('damaged', 'missing')) AS harmed
  FROM shipments
),
judged AS (
  SELECT w.order_id, w.order_date, bool_and(t.arrived AND coalesce(t.actual <= w.due, false)) AS on_time, NOT bool_or(t.harmed) AS intact
  FROM wanted w JOIN order_shipments l USING (order_id) JOIN trips t USING (shipment_id)
  WHERE w.due >= w.order_date
  GROUP BY ALL
  HAVING NOT bool_or(t.arrived AND (t.actual IS NULL OR t.actual < t.shipment_date))
)
SELECT date_trunc('month', order_date)::DATE, count(*), count(*) FILTER (on_time), count(*) FILTER (intact),
       count(*) FILTER (on_time AND intact), 100.0::DOUBLE * count(*) FILTER (on_time AND intact) / count(*)
FROM judged
GROUP BY 1
