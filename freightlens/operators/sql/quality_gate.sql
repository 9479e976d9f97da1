-- Thirteen defect rates (2 places, NULL as 0.0) checked against their inclusive bands.
WITH m AS (
  SELECT 1 AS ord, 'Null "orderPriority" (orders)' AS name, 2.0 AS lo, 6.0 AS hi,
         (SELECT CASE WHEN count(*) > 0 THEN CAST((2 * 10000 * (count(*) FILTER (WHERE orderPriority IS NULL))::HUGEINT + count(*)) // (2 * count(*)) AS DOUBLE) / 100 END FROM customer_orders) AS v
  UNION ALL SELECT 2, 'Null fulfillment_wh_id (orders)', 2.0, 6.0,
         (SELECT CASE WHEN count(*) > 0 THEN CAST((2 * 10000 * (count(*) FILTER (WHERE fulfillment_warehouse_id IS NULL))::HUGEINT + count(*)) // (2 * count(*)) AS DOUBLE) / 100 END FROM customer_orders)
  UNION ALL SELECT 3, 'Null quantity_on_hand (inventory)', 2.0, 6.0,
         (SELECT CASE WHEN count(*) > 0 THEN CAST((2 * 10000 * (count(*) FILTER (WHERE quantity_on_hand IS NULL))::HUGEINT + count(*)) // (2 * count(*)) AS DOUBLE) / 100 END FROM inventory)
  UNION ALL SELECT 4, 'Null reorder_level (inventory)', 2.0, 6.0,
         (SELECT CASE WHEN count(*) > 0 THEN CAST((2 * 10000 * (count(*) FILTER (WHERE reorder_level IS NULL))::HUGEINT + count(*)) // (2 * count(*)) AS DOUBLE) / 100 END FROM inventory)
  UNION ALL SELECT 5, 'Null carrier (shipments)', 2.0, 6.0,
         (SELECT CASE WHEN count(*) > 0 THEN CAST((2 * 10000 * (count(*) FILTER (WHERE carrier IS NULL))::HUGEINT + count(*)) // (2 * count(*)) AS DOUBLE) / 100 END FROM shipments)
  UNION ALL SELECT 6, 'Null shipment_cost (shipments)', 2.0, 6.0,
         (SELECT CASE WHEN count(*) > 0 THEN CAST((2 * 10000 * (count(*) FILTER (WHERE shipment_cost IS NULL))::HUGEINT + count(*)) // (2 * count(*)) AS DOUBLE) / 100 END FROM shipments)
  UNION ALL SELECT 7, 'Duplicate SKUs (products)', 1.0, 3.0,
         (SELECT CASE WHEN count(*) > 0 THEN CAST((2 * 10000 * (count(*) FILTER (WHERE c > 1))::HUGEINT + count(*)) // (2 * count(*)) AS DOUBLE) / 100 END
          FROM (SELECT sku, count(*) AS c FROM products WHERE sku IS NOT NULL GROUP BY 1))
  UNION ALL SELECT 8, 'Orphaned product_ids (ship_items)', 7.0, 11.0,
         (SELECT CASE WHEN count(*) > 0 THEN CAST((2 * 10000 * (count(*) FILTER (WHERE product_id NOT IN (SELECT product_id FROM products)))::HUGEINT + count(*)) // (2 * count(*)) AS DOUBLE) / 100 END FROM shipment_items)
  UNION ALL SELECT 9, 'Impossible dates (shipments)', 3.5, 6.5,
         (SELECT CASE WHEN t > 0 THEN CAST((2 * 10000 * b::HUGEINT + t) // (2 * t) AS DOUBLE) / 100 END FROM (
            SELECT count(*) FILTER (WHERE actual_delivery IS NOT NULL AND actual_delivery <> '') AS t,
                   count(*) FILTER (WHERE length(actual_delivery) = 10 AND regexp_full_match(actual_delivery, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(actual_delivery, '%Y-%m-%d')::DATE < shipment_date) AS b
            FROM shipments))
  UNION ALL SELECT 10, 'Missing delivery events', 12.0, 18.0,
         (SELECT CASE WHEN count(*) > 0 THEN CAST((2 * 10000 * (count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM delivery_events e WHERE e.shipment_id = s.shipment_id)))::HUGEINT + count(*)) // (2 * count(*)) AS DOUBLE) / 100 END FROM shipments s)
  UNION ALL SELECT 11, 'Weight mismatches (shipments)', 7.0, 13.0,
         (SELECT CASE WHEN count(*) > 0 THEN CAST((2 * 10000 * (count(*) FILTER (WHERE abs(s.totalWeight - c.calc) > 0.01 * greatest(c.calc, 0.001)))::HUGEINT + count(*)) // (2 * count(*)) AS DOUBLE) / 100 END
          FROM shipments s JOIN (SELECT si.shipment_id, sum(si.quantity * p.weightKg) AS calc FROM shipment_items si JOIN products p ON p.product_id = si.product_id GROUP BY 1) c
            ON c.shipment_id = s.shipment_id
          WHERE s.totalWeight IS NOT NULL AND c.calc > 0)
  UNION ALL SELECT 12, 'Negative inventory', 1.5, 4.5,
         (SELECT CASE WHEN count(quantity_on_hand) > 0 THEN CAST((2 * 10000 * (count(*) FILTER (WHERE quantity_on_hand < 0))::HUGEINT + count(quantity_on_hand)) // (2 * count(quantity_on_hand)) AS DOUBLE) / 100 END FROM inventory)
  UNION ALL SELECT 13, 'Past requested_delivery_date', 3.5, 6.5,
         (SELECT CASE WHEN t > 0 THEN CAST((2 * 10000 * b::HUGEINT + t) // (2 * t) AS DOUBLE) / 100 END FROM (
            SELECT count(*) FILTER (WHERE requested_delivery_date IS NOT NULL AND requested_delivery_date <> '') AS t,
                   count(*) FILTER (WHERE length(requested_delivery_date) = 10 AND regexp_full_match(requested_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(requested_delivery_date, '%Y-%m-%d')::DATE < order_date) AS b
            FROM customer_orders))
)
SELECT name, coalesce(v, 0.0) AS value, CAST(lo AS DOUBLE) AS lo, CAST(hi AS DOUBLE) AS hi,
       (lo <= coalesce(v, 0.0) AND coalesce(v, 0.0) <= hi) AS passed
FROM m ORDER BY ord
