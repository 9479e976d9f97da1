-- Monthly mean days from order to delivery by priority, one row per order link.
WITH s AS (
  SELECT shipment_id,
         CASE WHEN length(actual_delivery) = 10 AND regexp_full_match(actual_delivery, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(actual_delivery, '%Y-%m-%d')::DATE END AS actual
  FROM shipments WHERE shipment_status = 'delivered'
), g AS (
  SELECT date_trunc('month', o.order_date)::DATE AS month, o.orderPriority, count(*) AS n,
         sum(date_diff('day', o.order_date, s.actual))::HUGEINT AS total
  FROM customer_orders o
  JOIN order_shipments os ON os.order_id = o.order_id
  JOIN s ON s.shipment_id = os.shipment_id
  WHERE o.orderPriority IS NOT NULL AND s.actual IS NOT NULL AND s.actual >= o.order_date
  GROUP BY 1, 2
)
SELECT month, orderPriority, n::BIGINT AS order_count, CAST((2 * 10 * total + n) // (2 * n) AS DOUBLE) / 10 AS avg_fulfillment_days
FROM g ORDER BY month, orderPriority
