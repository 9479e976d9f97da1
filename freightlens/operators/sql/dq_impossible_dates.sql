-- Share of recorded actual deliveries (any text) that precede the shipment date.
WITH c AS (
  SELECT count(actual_delivery) AS total,
         count(*) FILTER (WHERE length(actual_delivery) = 10 AND regexp_full_match(actual_delivery, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                          AND try_strptime(actual_delivery, '%Y-%m-%d')::DATE < shipment_date) AS before
  FROM shipments
)
SELECT 'Impossible Delivery Dates' AS issue, total::BIGINT AS total_with_actual, before::BIGINT AS impossible_count,
       CASE WHEN total > 0 THEN CAST((2 * 10000 * before::HUGEINT + total) // (2 * total) AS DOUBLE) / 100 END AS impossible_pct,
       '5%' AS target
FROM c
