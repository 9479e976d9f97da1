-- Value lost on arrival per carrier and category, over lines with a known condition, shipment and product.
WITH covered AS (
  SELECT s.carrier, p.productCategory, i.conditionOnArrival AS condition, coalesce(i.quantity * p.unitCost, 0) AS value
  FROM shipment_items i JOIN shipments s USING (shipment_id) JOIN products p USING (product_id)
  WHERE i.conditionOnArrival IS NOT NULL
)
SELECT carrier, productCategory, count(*) AS lines,
       count(*) FILTER (condition = 'damaged') AS damaged_lines,
       count(*) FILTER (condition = 'missing') AS missing_lines,
       coalesce(sum(value) FILTER (condition IN ('damaged', 'missing')), 0)::DECIMAL(22, 2) AS lost_value,
       100 * coalesce(sum(value) FILTER (condition IN ('damaged', 'missing')), 0)::DOUBLE / nullif(sum(value), 0)::DOUBLE AS loss_pct
FROM covered GROUP BY 1, 2
