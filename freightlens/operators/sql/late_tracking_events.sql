WITH received AS (
  SELECT event_id, min(receipt_id) AS first_receipt, count(*) - 1 AS repeats, min(received_at) AS received_at
  FROM event_receipts GROUP BY event_id
),
happened AS (
  SELECT DISTINCT event_id, shipment_id,
         CASE WHEN regexp_full_match(event_timestamp, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') THEN try_cast(event_timestamp AS TIMESTAMP) END AS happened_at
  FROM delivery_events
),
joined AS (SELECT * FROM happened LEFT JOIN received USING (event_id)),
late AS (
  SELECT DISTINCT a.event_id FROM joined a JOIN joined b USING (shipment_id) WHERE b.happened_at > a.happened_at AND b.first_receipt < a.first_receipt
)
SELECT date_trunc('month', j.happened_at)::DATE, count(*), count(l.event_id), coalesce(sum(j.repeats), 0)::BIGINT,
       100.0::DOUBLE * count(l.event_id) / count(*), quantile_cont(epoch(j.received_at - j.happened_at) / 60, 0.5)
FROM joined j LEFT JOIN late l ON l.event_id = j.event_id
GROUP BY 1
