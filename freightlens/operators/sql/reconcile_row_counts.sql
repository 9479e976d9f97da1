-- Row counts against the default expectations with OK (95% or more), LOW or MISSING, and a total row.
WITH c AS (
  SELECT 'warehouses' AS table_name, count(*) AS row_count, 50 AS expected FROM warehouses
  UNION ALL SELECT 'products', count(*), 10000 FROM products
  UNION ALL SELECT 'customers', count(*), 50000 FROM customers
  UNION ALL SELECT 'inventory', count(*), 25000 FROM inventory
  UNION ALL SELECT 'orders', count(*), 500000 FROM customer_orders
  UNION ALL SELECT 'shipments', count(*), 800000 FROM shipments
  UNION ALL SELECT 'order_shipments', count(*), 500000 FROM order_shipments
  UNION ALL SELECT 'shipment_items', count(*), 2000000 FROM shipment_items
  UNION ALL SELECT 'delivery_events', count(*), 1500000 FROM delivery_events
)
SELECT table_name, row_count::BIGINT AS row_count, expected::BIGINT AS expected, row_count <> expected AS differs,
       CASE WHEN row_count >= 0.95 * expected THEN 'OK' ELSE 'LOW' END AS status
FROM c
UNION ALL
SELECT 'TOTAL', sum(row_count)::BIGINT, sum(expected)::BIGINT, sum(row_count) <> sum(expected), NULL FROM c
