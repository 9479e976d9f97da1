WITH timed AS (
  SELECT DISTINCT e.event_id, e.shipment_id, e.eventType, s.carrier, try_cast(e.event_timestamp AS TIMESTAMP) AS happened_at
  FROM delivery_events e JOIN shipments s USING (shipment_id)
  WHERE regexp_full_match(e.event_timestamp, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
),
steps AS (
  SELECT carrier, eventType AS from_event, lead(eventType) OVER w AS to_event, epoch(lead(happened_at) OVER w - happened_at) / 3600 AS hours
  FROM timed WHERE happened_at IS NOT NULL
  WINDOW w AS (PARTITION BY shipment_id ORDER BY happened_at, event_id)
)
SELECT carrier, from_event, to_event, count(*), quantile_cont(hours, 0.5), quantile_cont(hours, 0.95)
FROM steps WHERE hours IS NOT NULL
GROUP BY ALL
