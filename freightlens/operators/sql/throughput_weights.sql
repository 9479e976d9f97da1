-- Throughput share per warehouse: type budget split by capacity, normalised to 1.
WITH t AS (SELECT warehouse_type, sum(capacitySqft) AS cap FROM warehouses GROUP BY 1),
raw AS (
  SELECT w.warehouse_id,
         CASE WHEN t.cap > 0 THEN
              CASE w.warehouse_type WHEN 'hub' THEN 0.60 WHEN 'regional' THEN 0.30 WHEN 'micro-fulfillment' THEN 0.10 ELSE 0 END
              * w.capacitySqft / t.cap ELSE 0 END AS r
  FROM warehouses w JOIN t ON t.warehouse_type = w.warehouse_type
)
SELECT warehouse_id, CAST(r AS DOUBLE) / sum(CAST(r AS DOUBLE)) OVER () AS throughput_weight FROM raw
