-- Kaplan-Meier shares of shipments delivered by each number of days, by carrier.
WITH last AS (SELECT max(shipment_date) AS day FROM shipments),
s AS (
  SELECT carrier, shipment_date, coalesce(shipment_status = 'delivered', false) AS delivered,
         CASE WHEN regexp_full_match(actual_delivery, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(actual_delivery AS DATE) END AS actual
  FROM shipments
),
timed AS (
  SELECT carrier, delivered AND actual <= day AS seen,
         CASE WHEN delivered AND actual <= day THEN actual - shipment_date ELSE day - shipment_date END AS days
  FROM s, last WHERE NOT delivered OR actual >= shipment_date
),
steps AS (SELECT carrier, days, count(*) AS delivered FROM timed WHERE seen GROUP BY ALL),
risk AS (
  SELECT e.carrier, e.days, e.delivered, count(*) AS at_risk
  FROM steps e JOIN timed t ON t.carrier IS NOT DISTINCT FROM e.carrier AND t.days >= e.days GROUP BY ALL
)
SELECT a.carrier, a.days::INT AS days, a.at_risk, a.delivered, 1 - product(1 - b.delivered / b.at_risk) AS delivered_share
FROM risk a JOIN risk b ON b.carrier IS NOT DISTINCT FROM a.carrier AND b.days <= a.days GROUP BY ALL
