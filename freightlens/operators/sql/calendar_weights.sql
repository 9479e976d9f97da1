-- Daily weights over the order-date span: weekday x month x 1.15^(years since the first year), normalised to 1.
WITH span AS (SELECT min(order_date) AS lo, max(order_date) AS hi FROM customer_orders),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day, year(lo) AS y0 FROM span),
raw AS (
  SELECT day,
         CASE dayofweek(day) WHEN 6 THEN 0.6 WHEN 0 THEN 0.4 ELSE 1.0 END
         * CASE WHEN month(day) <= 3 THEN 0.8 WHEN month(day) <= 9 THEN 1.0 WHEN month(day) = 10 THEN 1.5 WHEN month(day) = 11 THEN 1.75 ELSE 2.0 END
         * pow(1.15, year(day) - y0) AS r
  FROM days
)
SELECT day, CAST(r AS DOUBLE) / sum(CAST(r AS DOUBLE)) OVER () AS weight FROM raw
