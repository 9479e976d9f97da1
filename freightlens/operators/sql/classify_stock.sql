-- Stock class of each record from its quantity and reorder level.
SELECT inventory_id,
       CASE WHEN quantity_on_hand IS NULL THEN NULL
            WHEN quantity_on_hand <= 0 THEN 'out_of_stock'
            WHEN reorder_level IS NULL THEN NULL
            WHEN quantity_on_hand < reorder_level THEN 'low_stock'
            ELSE 'in_stock' END AS stock_class
FROM inventory
