-- The event feed as text, every row once per occurrence.
SELECT CAST(event_id AS VARCHAR) AS event_id, CAST(shipment_id AS VARCHAR) AS shipment_id, eventType, event_timestamp, location, delay_reason
FROM delivery_events
