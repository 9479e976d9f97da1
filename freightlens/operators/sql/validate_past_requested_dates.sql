-- Requested delivery dates before the order date, over non-blank texts.
WITH c AS (
  SELECT count(*) FILTER (WHERE requested_delivery_date IS NOT NULL AND requested_delivery_date <> '') AS total,
         count(*) FILTER (WHERE length(requested_delivery_date) = 10 AND regexp_full_match(requested_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                          AND try_strptime(requested_delivery_date, '%Y-%m-%d')::DATE < order_date) AS before
  FROM customer_orders
)
SELECT before::BIGINT AS past_count, total::BIGINT AS total_with_rdd,
       CASE WHEN total > 0 THEN CAST((2 * 10000 * before::HUGEINT + total) // (2 * total) AS DOUBLE) / 100 END AS past_rdd_pct, '~5%' AS target
FROM c
