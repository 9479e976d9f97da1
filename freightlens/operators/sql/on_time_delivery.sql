-- Monthly on-time rate of delivered shipments with a valid actual date.
WITH s AS (
  SELECT shipment_date, estimated_delivery,
         CASE WHEN length(actual_delivery) = 10 AND regexp_full_match(actual_delivery, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(actual_delivery, '%Y-%m-%d')::DATE END AS actual
  FROM shipments
  WHERE shipment_status = 'delivered' AND estimated_delivery IS NOT NULL
), g AS (
  SELECT date_trunc('month', shipment_date)::DATE AS month, count(*) AS total_delivered,
         count(*) FILTER (WHERE actual <= estimated_delivery) AS on_time
  FROM s WHERE actual IS NOT NULL AND actual >= shipment_date
  GROUP BY 1
)
SELECT month, total_delivered::BIGINT AS total_delivered, on_time::BIGINT AS on_time,
       (total_delivered - on_time)::BIGINT AS late,
       CAST((2 * 10000 * on_time::HUGEINT + total_delivered) // (2 * total_delivered) AS DOUBLE) / 100 AS on_time_pct
FROM g ORDER BY month
