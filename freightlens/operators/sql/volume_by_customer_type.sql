-- Customers, orders, mean order value and revenue per customer type, customers without orders included.
WITH g AS (
  SELECT c.customerType, count(DISTINCT c.customer_id) AS customer_count, count(o.order_id) AS total_orders,
         CAST(sum(o.total_amount) * 100 AS HUGEINT) AS amount, count(o.total_amount) AS amount_n
  FROM customers c LEFT JOIN customer_orders o ON o.customer_id = c.customer_id GROUP BY 1
)
SELECT customerType, customer_count::BIGINT AS customer_count, total_orders::BIGINT AS total_orders,
       CASE WHEN amount_n > 0 THEN sign(amount) * CAST((2 * abs(amount) * 100 + 100 * amount_n) // (2 * 100 * amount_n) AS DOUBLE) / 100 END AS avg_order_value,
       CASE WHEN amount IS NOT NULL THEN CAST(amount AS DOUBLE) / 100 END AS total_revenue
FROM g ORDER BY total_orders DESC, customerType
