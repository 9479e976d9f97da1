-- Reorder level of each stock record from its product's category (default 100).
SELECT i.inventory_id,
       CAST(CASE p.productCategory
              WHEN 'electronics' THEN 80 WHEN 'furniture' THEN 30 WHEN 'clothing' THEN 150 WHEN 'food' THEN 200
              WHEN 'automotive' THEN 50 WHEN 'health' THEN 120 WHEN 'toys' THEN 100 WHEN 'office' THEN 180
              ELSE 100 END AS INTEGER) AS assigned_reorder_level
FROM inventory i LEFT JOIN products p ON p.product_id = i.product_id
