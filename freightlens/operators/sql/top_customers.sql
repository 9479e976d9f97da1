-- The 20 known customers with the most orders (ties by id), with spend.
WITH per AS (
  SELECT customer_id, count(*) AS n, CAST(sum(total_amount) * 100 AS HUGEINT) AS amount, count(total_amount) AS amount_n
  FROM customer_orders GROUP BY 1
)
SELECT c.customer_id, c.customer_name, c.customerType, per.n::BIGINT AS order_count,
       CASE WHEN per.amount IS NOT NULL THEN CAST(per.amount AS DOUBLE) / 100 END AS total_spent,
       CASE WHEN per.amount_n > 0 THEN sign(per.amount) * CAST((2 * abs(per.amount) * 100 + 100 * per.amount_n) // (2 * 100 * per.amount_n) AS DOUBLE) / 100 END AS avg_order_value
FROM customers c JOIN per ON per.customer_id = c.customer_id
ORDER BY order_count DESC, c.customer_id LIMIT 20
