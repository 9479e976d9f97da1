-- Key, NOT NULL and length violations of each table against its declared schema.
WITH v AS (
SELECT 'warehouses' AS table_name, (count(*) - count(DISTINCT warehouse_id) + count(*) FILTER (WHERE warehouse_id IS NULL))::BIGINT AS key_violations,
       count(*) FILTER (WHERE warehouse_id IS NULL OR warehouse_name IS NULL OR warehouse_type IS NULL OR country IS NULL OR city IS NULL OR region IS NULL OR capacitySqft IS NULL)::BIGINT AS not_null_violations,
       count(*) FILTER (WHERE length(warehouse_name) > 100 OR length(warehouse_type) > 30 OR length(country) > 50 OR length(city) > 80 OR length(region) > 30 OR length(operational_since) > 20)::BIGINT AS length_violations
FROM warehouses
UNION ALL
SELECT 'products', count(*) - count(DISTINCT product_id) + count(*) FILTER (WHERE product_id IS NULL),
       count(*) FILTER (WHERE product_id IS NULL OR sku IS NULL OR product_name IS NULL OR productCategory IS NULL),
       count(*) FILTER (WHERE length(sku) > 20 OR length(product_name) > 150 OR length(productCategory) > 50)
FROM products
UNION ALL
SELECT 'customers', count(*) - count(DISTINCT customer_id) + count(*) FILTER (WHERE customer_id IS NULL),
       count(*) FILTER (WHERE customer_id IS NULL OR customer_name IS NULL OR customerType IS NULL OR country IS NULL),
       count(*) FILTER (WHERE length(customer_name) > 120 OR length(customerType) > 10 OR length(email) > 150 OR length(country) > 50
                          OR length(city) > 80 OR length(account_status) > 20 OR length(create_date) > 30)
FROM customers
UNION ALL
SELECT 'inventory', count(*) - count(DISTINCT inventory_id) + count(*) FILTER (WHERE inventory_id IS NULL),
       count(*) FILTER (WHERE inventory_id IS NULL OR warehouse_id IS NULL OR product_id IS NULL),
       count(*) FILTER (WHERE length(stockStatus) > 20 OR length(last_updated) > 30)
FROM inventory
UNION ALL
SELECT 'orders', count(*) - count(DISTINCT order_id) + count(*) FILTER (WHERE order_id IS NULL),
       count(*) FILTER (WHERE order_id IS NULL OR customer_id IS NULL OR order_date IS NULL),
       count(*) FILTER (WHERE length(orderPriority) > 20 OR length(requested_delivery_date) > 20 OR length(order_status) > 20)
FROM customer_orders
UNION ALL
SELECT 'shipments', count(*) - count(DISTINCT shipment_id) + count(*) FILTER (WHERE shipment_id IS NULL),
       count(*) FILTER (WHERE shipment_id IS NULL OR origin_warehouse_id IS NULL OR shipment_date IS NULL),
       count(*) FILTER (WHERE length(carrier) > 30 OR length(actual_delivery) > 20 OR length(shipment_status) > 20)
FROM shipments
UNION ALL
SELECT 'order_shipments', count(*) - count(DISTINCT order_shipment_id) + count(*) FILTER (WHERE order_shipment_id IS NULL),
       count(*) FILTER (WHERE order_shipment_id IS NULL OR order_id IS NULL OR shipment_id IS NULL), 0
FROM order_shipments
UNION ALL
SELECT 'shipment_items', count(*) - count(DISTINCT shipment_item_id) + count(*) FILTER (WHERE shipment_item_id IS NULL),
       count(*) FILTER (WHERE shipment_item_id IS NULL OR shipment_id IS NULL OR product_id IS NULL OR quantity IS NULL),
       count(*) FILTER (WHERE length(conditionOnArrival) > 20)
FROM shipment_items
UNION ALL
SELECT 'delivery_events', count(*) - count(DISTINCT event_id) + count(*) FILTER (WHERE event_id IS NULL),
       count(*) FILTER (WHERE event_id IS NULL OR shipment_id IS NULL OR eventType IS NULL),
       count(*) FILTER (WHERE length(eventType) > 30 OR length(event_timestamp) > 30 OR length(location) > 100 OR length(delay_reason) > 50)
FROM delivery_events
)
SELECT table_name, key_violations::BIGINT AS key_violations, not_null_violations::BIGINT AS not_null_violations,
       length_violations::BIGINT AS length_violations, (key_violations = 0 AND not_null_violations = 0 AND length_violations = 0) AS valid
FROM v
