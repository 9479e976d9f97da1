-- Origin and destination countries and a cross-border flag per shipment (NULL destination is domestic).
SELECT s.shipment_id, wo.country AS origin_country, coalesce(wd.country, wo.country) AS dest_country,
       coalesce(wo.country <> coalesce(wd.country, wo.country), false) AS is_cross_border
FROM shipments s
LEFT JOIN warehouses wo ON wo.warehouse_id = s.origin_warehouse_id
LEFT JOIN warehouses wd ON wd.warehouse_id = s.dest_warehouse_id
