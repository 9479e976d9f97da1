-- Standard site names for warehouses and SKU codes for products.
SELECT 'warehouse' AS entity, warehouse_id AS id,
       city || ' ' || list_aggregate(list_transform(regexp_extract_all(warehouse_type, '([A-Za-z]+|[^A-Za-z]+)'),
                                                    lambda r: CASE WHEN regexp_matches(r, '^[A-Za-z]') THEN upper(r[1]) || lower(r[2:]) ELSE r END), 'string_agg', '')
       || ' WH-' || lpad(CAST(warehouse_id AS VARCHAR), CAST(greatest(3, length(CAST(warehouse_id AS VARCHAR))) AS INTEGER), '0') AS label
FROM warehouses
UNION ALL
SELECT 'product', product_id,
       CASE productCategory WHEN 'electronics' THEN 'ELC' WHEN 'furniture' THEN 'FRN' WHEN 'clothing' THEN 'CLT' WHEN 'food' THEN 'FOD'
            WHEN 'automotive' THEN 'AUT' WHEN 'health' THEN 'HLT' WHEN 'toys' THEN 'TOY' WHEN 'office' THEN 'OFC' END
       || '-' || lpad(CAST(product_id % 100000 AS VARCHAR), 5, '0')
FROM products
