-- Each shipment's weight recomputed from its lines and the stored catalogue weights.
WITH per AS (
  SELECT si.shipment_id, sum(si.quantity * coalesce(p.weightKg, 0)) AS w
  FROM shipment_items si LEFT JOIN products p ON p.product_id = si.product_id GROUP BY 1
)
SELECT s.shipment_id, CAST(round(per.w, 2) AS DECIMAL(12, 2)) AS totalWeight
FROM shipments s LEFT JOIN per ON per.shipment_id = s.shipment_id
