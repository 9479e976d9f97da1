-- Typed actual delivery dates per shipment and event times per distinct event, stacked.
SELECT shipment_id,
       CASE WHEN length(actual_delivery) = 10 AND regexp_full_match(actual_delivery, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_strptime(actual_delivery, '%Y-%m-%d')::DATE END AS actual_date,
       CAST(NULL AS BIGINT) AS event_id, CAST(NULL AS TIMESTAMP) AS event_time
FROM shipments
UNION ALL
SELECT NULL, NULL, event_id,
       CASE WHEN length(event_timestamp) = 19
                 AND regexp_full_match(event_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
            THEN try_strptime(event_timestamp, '%Y-%m-%d %H:%M:%S') END
FROM (SELECT DISTINCT ON (event_id) event_id, event_timestamp FROM delivery_events)
