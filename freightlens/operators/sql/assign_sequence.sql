-- Gap-free sequence of distinct events by shipment, strictly parsed time (unparseable last), event id.
WITH e AS (SELECT DISTINCT ON (event_id) event_id, shipment_id, event_timestamp FROM delivery_events),
t AS (
  SELECT event_id, shipment_id,
         CASE WHEN length(event_timestamp) = 19
                   AND regexp_full_match(event_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
              THEN try_strptime(event_timestamp, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM e
)
SELECT event_id, row_number() OVER (ORDER BY shipment_id, ts NULLS LAST, event_id)::BIGINT AS seq FROM t
