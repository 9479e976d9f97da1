-- Days from order to delivery by priority and customer type, one row per order link.
WITH s AS (
  SELECT shipment_id,
         CASE WHEN length(actual_delivery) = 10 AND regexp_full_match(actual_delivery, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(actual_delivery, '%Y-%m-%d')::DATE END AS actual
  FROM shipments WHERE shipment_status = 'delivered'
), j AS (
  SELECT o.orderPriority, c.customerType, date_diff('day', o.order_date, s.actual) AS days
  FROM customer_orders o
  JOIN order_shipments os ON os.order_id = o.order_id
  JOIN s ON s.shipment_id = os.shipment_id
  JOIN customers c ON c.customer_id = o.customer_id
  WHERE o.orderPriority IS NOT NULL AND s.actual IS NOT NULL AND s.actual >= o.order_date
), g AS (
  SELECT orderPriority, customerType, count(*) AS n, sum(days)::HUGEINT AS total, list_sort(list(days)) AS xs,
         min(days) AS min_days, max(days) AS max_days
  FROM j GROUP BY 1, 2
), q AS (
  SELECT *, (n - 1) // 2 AS mlo, (n - 1) % 2 AS mrem, (95 * (n - 1)) // 100 AS plo, (95 * (n - 1)) % 100 AS prem FROM g
)
SELECT orderPriority, customerType, n::BIGINT AS order_count,
       CAST((2 * 10 * total + n) // (2 * n) AS DOUBLE) / 10 AS avg_fulfillment_days,
       CAST((2 * 10 * (xs[mlo + 1] * 2 + mrem * (xs[mlo + 1 + CASE WHEN mrem > 0 THEN 1 ELSE 0 END] - xs[mlo + 1]))::HUGEINT + 2) // (2 * 2) AS DOUBLE) / 10 AS median_days,
       CAST((2 * 10 * (xs[plo + 1] * 100 + prem * (xs[plo + 1 + CASE WHEN prem > 0 THEN 1 ELSE 0 END] - xs[plo + 1]))::HUGEINT + 100) // (2 * 100) AS DOUBLE) / 10 AS p95_days,
       min_days::INTEGER AS min_days, max_days::INTEGER AS max_days
FROM q ORDER BY orderPriority, customerType
