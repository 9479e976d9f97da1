-- Six defect rates against their targets; REVIEW beyond 3 points.
-- One scan per table counts the faulty rows ("bad") among those that could be ("n").
WITH targets(issue, goal, target) AS (
  VALUES ('Orphaned Product IDs', 9, '8-10%'), ('Impossible Delivery Dates', 5, '5%'), ('Shipments Missing Events', 15, '15%'),
         ('Past Requested Delivery Date', 5, '5%'), ('Negative Inventory', 3, '~3%'), ('Duplicate SKUs', 2, '2%')
),
trips AS (
  SELECT s.shipment_id, actual_delivery, e.shipment_id IS NULL AS untracked,
         CASE WHEN regexp_full_match(actual_delivery, '\d{4}-\d\d-\d\d') THEN try_cast(actual_delivery AS DATE) END < shipment_date AS early
  FROM shipments s LEFT JOIN (SELECT DISTINCT shipment_id FROM delivery_events) e USING (shipment_id)
),
counts(issue, bad, n) AS (
  SELECT 'Impossible Delivery Dates', count_if(early), count(actual_delivery) FROM trips
  UNION ALL SELECT 'Shipments Missing Events', count_if(untracked), count(*) FROM trips
  UNION ALL SELECT 'Orphaned Product IDs', count(*) - count(p.product_id), count(*) FROM shipment_items i LEFT JOIN products p USING (product_id)
  UNION ALL SELECT 'Duplicate SKUs', count(*) - count(DISTINCT sku), count(*) FROM products
  UNION ALL SELECT 'Negative Inventory', count_if(quantity_on_hand < 0), count(quantity_on_hand) FROM inventory
  UNION ALL SELECT 'Past Requested Delivery Date',
    count_if(CASE WHEN regexp_full_match(requested_delivery_date, '\d{4}-\d\d-\d\d') THEN try_cast(requested_delivery_date AS DATE) END < order_date),
    count(requested_delivery_date) FROM customer_orders
),
rates AS (SELECT issue, CASE WHEN n > 0 THEN ((20000 * bad::HUGEINT + n) // (2 * n))::DOUBLE / 100 END AS actual_pct FROM counts)
SELECT issue, actual_pct, target, CASE WHEN abs(actual_pct - goal) <= 3 THEN 'PASS' ELSE 'REVIEW' END AS status
FROM targets JOIN rates USING (issue) ORDER BY issue
