-- NULL rates of six critical columns as labelled check rows.
WITH r AS (
  SELECT 'orders."orderPriority"' AS column_check, count(*) AS total, count(*) FILTER (WHERE orderPriority IS NULL) AS n FROM customer_orders
  UNION ALL SELECT 'orders.fulfillment_warehouse_id', count(*), count(*) FILTER (WHERE fulfillment_warehouse_id IS NULL) FROM customer_orders
  UNION ALL SELECT 'inventory.quantity_on_hand', count(*), count(*) FILTER (WHERE quantity_on_hand IS NULL) FROM inventory
  UNION ALL SELECT 'inventory.reorder_level', count(*), count(*) FILTER (WHERE reorder_level IS NULL) FROM inventory
  UNION ALL SELECT 'shipments.carrier', count(*), count(*) FILTER (WHERE carrier IS NULL) FROM shipments
  UNION ALL SELECT 'shipments.shipment_cost', count(*), count(*) FILTER (WHERE shipment_cost IS NULL) FROM shipments
)
SELECT column_check, CASE WHEN total > 0 THEN CAST((2 * 10000 * n::HUGEINT + total) // (2 * total) AS DOUBLE) / 100 END AS null_pct, '3-5%' AS target
FROM r
