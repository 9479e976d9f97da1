WITH budget(warehouse_type, share) AS (VALUES ('hub', 0.6), ('regional', 0.3), ('micro-fulfillment', 0.1)),
split AS (
  SELECT w.warehouse_id,
         coalesce(b.share::DOUBLE * w.capacitySqft / nullif(sum(w.capacitySqft) OVER (PARTITION BY w.warehouse_type), 0), 0) AS part
  FROM warehouses w LEFT JOIN budget b USING (warehouse_type)
),
sent AS (
  SELECT s.shipment_id, s.origin_warehouse_id AS warehouse_id, date_trunc('month', s.shipment_date)::DATE AS month
  FROM shipments s WHERE s.origin_warehouse_id IN (SELECT warehouse_id FROM warehouses)
),
lines AS (
  SELECT t.warehouse_id, t.month, sum(i.quantity) AS units, sum(i.quantity * coalesce(p.weightKg, 0)) AS kg
  FROM sent t JOIN shipment_items i USING (shipment_id) LEFT JOIN products p USING (product_id)
  GROUP BY ALL
),
trips AS (SELECT warehouse_id, month, count(*) AS n FROM sent GROUP BY ALL),
grid AS (
  SELECT x.warehouse_id, m.month, x.part / (SELECT sum(part) FROM split) AS weight, coalesce(t.n, 0) AS n
  FROM split x CROSS JOIN (SELECT DISTINCT month FROM sent) m LEFT JOIN trips t ON t.warehouse_id = x.warehouse_id AND t.month = m.month
)
SELECT g.warehouse_id, g.month, g.n::BIGINT, coalesce(l.units, 0)::BIGINT, coalesce(l.kg, 0)::DECIMAL(22,2), g.weight,
       g.n / sum(g.n) OVER (PARTITION BY g.month), g.n / sum(g.n) OVER (PARTITION BY g.month) - g.weight
FROM grid g LEFT JOIN lines l ON l.warehouse_id = g.warehouse_id AND l.month = g.month
