-- Price per shipment: weight x 2.50 x carrier factor x 1.8 when cross-border, exact decimals.
WITH r AS (
  SELECT s.shipment_id, s.totalWeight, s.carrier,
         coalesce(wo.country <> coalesce(wd.country, wo.country), false) AS cross_border
  FROM shipments s
  LEFT JOIN warehouses wo ON wo.warehouse_id = s.origin_warehouse_id
  LEFT JOIN warehouses wd ON wd.warehouse_id = s.dest_warehouse_id
)
SELECT shipment_id,
       CAST(round(totalWeight * 2.50
                  * CASE carrier WHEN 'AeroParcel' THEN 1.20 WHEN 'UniFreight' THEN 1.20 WHEN 'DeltaLink' THEN 1.15 ELSE 1.0 END
                  * CASE WHEN cross_border THEN 1.8 ELSE 1 END, 2) AS DECIMAL(14, 2)) AS priced_cost
FROM r
