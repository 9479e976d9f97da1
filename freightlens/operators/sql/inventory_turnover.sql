-- Per category: mean stock (per-product means kept to 17 decimals, sums rounded to 8), mean shipped and turnover.
WITH shipped AS (
  SELECT product_id, sum(quantity)::HUGEINT AS shipped FROM shipment_items GROUP BY 1
), stock AS (
  SELECT product_id,
         sign(sum(quantity_on_hand))::HUGEINT * (abs(sum(quantity_on_hand))::HUGEINT * 100000000000000000 // count(*)) AS stock_units
  FROM inventory WHERE quantity_on_hand IS NOT NULL GROUP BY 1
), g AS (
  SELECT p.productCategory, count(DISTINCT p.product_id) AS product_count,
         sign(sum(stock.stock_units))::HUGEINT * ((abs(sum(stock.stock_units)) + 500000000) // 1000000000) AS stock_sum, count(stock.stock_units) AS stock_n,
         sum(shipped.shipped) AS shipped_sum, count(shipped.shipped) AS shipped_n
  FROM products p LEFT JOIN shipped ON shipped.product_id = p.product_id LEFT JOIN stock ON stock.product_id = p.product_id
  GROUP BY 1
)
SELECT productCategory, product_count::BIGINT AS product_count,
       CASE WHEN stock_n > 0 THEN sign(stock_sum) * CAST((2 * abs(stock_sum) * 10 + stock_n * 100000000) // (2 * stock_n * 100000000) AS DOUBLE) / 10 END AS avg_inventory,
       CASE WHEN shipped_n > 0 THEN sign(shipped_sum) * CAST((2 * abs(shipped_sum) * 10 + shipped_n) // (2 * shipped_n) AS DOUBLE) / 10 END AS avg_shipped,
       CASE WHEN stock_sum <> 0 AND shipped_sum IS NOT NULL THEN
            sign(shipped_sum) * sign(stock_sum) * CAST((2 * abs(shipped_sum) * 100000000 * 100 + abs(stock_sum)) // (2 * abs(stock_sum)) AS DOUBLE) / 100 END AS turnover_ratio
FROM g ORDER BY turnover_ratio DESC NULLS LAST, productCategory
