-- The shipments table with each declared weight replaced by its lines' weight.
WITH per AS (
  SELECT si.shipment_id, sum(si.quantity * coalesce(p.weightKg, 0)) AS w
  FROM shipment_items si LEFT JOIN products p ON p.product_id = si.product_id GROUP BY 1
)
SELECT s.shipment_id, s.origin_warehouse_id, s.dest_warehouse_id, s.shipment_date, s.carrier, s.estimated_delivery, s.actual_delivery,
       s.shipment_status, CAST(round(per.w, 2) AS DECIMAL(10, 2)) AS totalWeight, s.shipment_cost, s.total_cost, s.cost_amount
FROM shipments s LEFT JOIN per ON per.shipment_id = s.shipment_id
