-- Counts every shipment on every day it is under way, and keeps each warehouse's largest count.
WITH s AS (
  SELECT origin_warehouse_id AS warehouse_id, shipment_date AS day, estimated_delivery,
         CASE WHEN regexp_full_match(actual_delivery, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(actual_delivery AS DATE) END AS actual
  FROM shipments
), ended AS (
  SELECT warehouse_id, day, CASE WHEN actual >= day THEN actual WHEN estimated_delivery >= day THEN estimated_delivery END AS last_day FROM s
), each_day AS (
  SELECT warehouse_id, unnest(generate_series(day, last_day, INTERVAL 1 DAY))::DATE AS day FROM ended WHERE last_day IS NOT NULL
), counts AS (SELECT warehouse_id, day, count(*) AS n FROM each_day GROUP BY ALL)
SELECT warehouse_id, n AS peak_shipments, min(day) AS first_peak_day, count(*) AS peak_days
FROM counts c WHERE n = (SELECT max(n) FROM counts m WHERE m.warehouse_id = c.warehouse_id) GROUP BY ALL
