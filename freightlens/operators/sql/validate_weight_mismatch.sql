-- Shipments whose declared weight is off the lines' weight by more than 1% (calculated weight above zero).
WITH calc AS (
  SELECT si.shipment_id, sum(si.quantity * p.weightKg) AS calc
  FROM shipment_items si JOIN products p ON p.product_id = si.product_id GROUP BY 1
), c AS (
  SELECT count(*) AS total,
         count(*) FILTER (WHERE abs(s.totalWeight - calc.calc) > 0.01 * greatest(calc.calc, 0.001)) AS mismatched
  FROM shipments s JOIN calc ON calc.shipment_id = s.shipment_id
  WHERE s.totalWeight IS NOT NULL AND calc.calc > 0
)
SELECT mismatched::BIGINT AS mismatched_count, total::BIGINT AS total_comparable,
       CASE WHEN total > 0 THEN CAST((2 * 10000 * mismatched::HUGEINT + total) // (2 * total) AS DOUBLE) / 100 END AS mismatch_pct, '~10%' AS target
FROM c
