-- Share of requested delivery dates (any text) before the order date.
WITH c AS (
  SELECT count(requested_delivery_date) AS total,
         count(*) FILTER (WHERE length(requested_delivery_date) = 10 AND regexp_full_match(requested_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                          AND try_strptime(requested_delivery_date, '%Y-%m-%d')::DATE < order_date) AS before
  FROM customer_orders
)
SELECT 'Past Requested Delivery Date' AS issue, total::BIGINT AS total_orders_checked, before::BIGINT AS past_date_count,
       CASE WHEN total > 0 THEN CAST((2 * 10000 * before::HUGEINT + total) // (2 * total) AS DOUBLE) / 100 END AS past_date_pct,
       '5%' AS target
FROM c
