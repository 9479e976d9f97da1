WITH levels(productCategory, level) AS (
  VALUES ('electronics', 80), ('furniture', 30), ('clothing', 150), ('food', 200),
         ('automotive', 50), ('health', 120), ('toys', 100), ('office', 180)
),
stock AS (
  SELECT *, CASE WHEN regexp_full_match(last_updated, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') THEN try_cast(last_updated AS TIMESTAMP) END AS updated_at
  FROM inventory WHERE quantity_on_hand IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY warehouse_id, product_id ORDER BY updated_at DESC NULLS LAST, inventory_id DESC) = 1
),
demand AS (
  SELECT s.origin_warehouse_id AS warehouse_id, i.product_id, sum(i.quantity)::BIGINT AS units
  FROM shipments s JOIN shipment_items i USING (shipment_id)
  WHERE s.shipment_date > (SELECT max(shipment_date) FROM shipments) - INTERVAL 90 DAY
  GROUP BY ALL
),
plan AS (
  SELECT k.warehouse_id, k.product_id, k.quantity_on_hand AS quantity,
         coalesce(k.reorder_level, l.level, 100) AS level, coalesce(d.units, 0) AS units
  FROM stock k LEFT JOIN products p USING (product_id) LEFT JOIN levels l USING (productCategory)
  LEFT JOIN demand d ON d.warehouse_id = k.warehouse_id AND d.product_id = k.product_id
)
SELECT warehouse_id, product_id, quantity, level::INT, greatest(level - quantity, 0)::BIGINT, units,
       CASE WHEN units > 0 THEN 90.0::DOUBLE * greatest(quantity, 0) / units END
FROM plan
