-- Rows written per CSV folder.
SELECT 'warehouses' AS table_name, count(*)::BIGINT AS rows_written FROM warehouses
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'customers', count(*) FROM customers
UNION ALL SELECT 'inventory', count(*) FROM inventory
UNION ALL SELECT 'orders', count(*) FROM customer_orders
UNION ALL SELECT 'shipments', count(*) FROM shipments
UNION ALL SELECT 'order_shipments', count(*) FROM order_shipments
UNION ALL SELECT 'shipment_items', count(*) FROM shipment_items
UNION ALL SELECT 'delivery_events', count(*) FROM delivery_events
