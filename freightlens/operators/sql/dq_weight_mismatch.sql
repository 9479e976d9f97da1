-- Share of checked shipments whose declared weight is off its lines' weight by more than 15%.
WITH calc AS (
  SELECT si.shipment_id, sum(si.quantity * p.weightKg) AS calc
  FROM shipment_items si JOIN products p ON p.product_id = si.product_id GROUP BY 1
), c AS (
  SELECT count(*) AS total,
         count(*) FILTER (WHERE calc.calc > 0 AND abs(s.totalWeight - calc.calc) > 0.15 * calc.calc) AS mismatched
  FROM shipments s JOIN calc ON calc.shipment_id = s.shipment_id WHERE s.totalWeight IS NOT NULL
)
SELECT 'Weight Mismatches in shipments' AS issue, total::BIGINT AS total_checked, mismatched::BIGINT AS mismatch_count,
       CASE WHEN total > 0 THEN CAST((2 * 10000 * mismatched::HUGEINT + total) // (2 * total) AS DOUBLE) / 100 END AS mismatch_pct,
       '10%' AS target
FROM c
