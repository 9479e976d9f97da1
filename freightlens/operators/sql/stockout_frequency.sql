-- Stock-outs (quantity <= 0) and negatives by product category and warehouse type.
WITH g AS (
  SELECT p.productCategory, w.warehouse_type, count(*) AS n,
         count(*) FILTER (WHERE i.quantity_on_hand <= 0) AS so, count(*) FILTER (WHERE i.quantity_on_hand < 0) AS neg
  FROM inventory i JOIN products p ON p.product_id = i.product_id JOIN warehouses w ON w.warehouse_id = i.warehouse_id
  WHERE i.quantity_on_hand IS NOT NULL GROUP BY 1, 2
)
SELECT productCategory, warehouse_type, n::BIGINT AS inventory_records, so::BIGINT AS stockout_count, neg::BIGINT AS negative_inventory,
       CAST((2 * 10000 * so::HUGEINT + n) // (2 * n) AS DOUBLE) / 100 AS stockout_pct
FROM g ORDER BY stockout_pct DESC, productCategory, warehouse_type
