-- NULL counts and rates of six critical columns.
WITH r AS (
  SELECT 'Nulls in orders.orderPriority' AS field, count(*) AS total, count(*) FILTER (WHERE orderPriority IS NULL) AS n FROM customer_orders
  UNION ALL SELECT 'Nulls in orders.fulfillment_warehouse_id', count(*), count(*) FILTER (WHERE fulfillment_warehouse_id IS NULL) FROM customer_orders
  UNION ALL SELECT 'Nulls in shipments.carrier', count(*), count(*) FILTER (WHERE carrier IS NULL) FROM shipments
  UNION ALL SELECT 'Nulls in shipments.shipment_cost', count(*), count(*) FILTER (WHERE shipment_cost IS NULL) FROM shipments
  UNION ALL SELECT 'Nulls in inventory.quantity_on_hand', count(*), count(*) FILTER (WHERE quantity_on_hand IS NULL) FROM inventory
  UNION ALL SELECT 'Nulls in inventory.reorder_level', count(*), count(*) FILTER (WHERE reorder_level IS NULL) FROM inventory
)
SELECT field, total::BIGINT AS total, n::BIGINT AS null_count,
       CASE WHEN total > 0 THEN CAST((2 * 10000 * n::HUGEINT + total) // (2 * total) AS DOUBLE) / 100 END AS null_pct,
       '3-5%' AS target
FROM r
