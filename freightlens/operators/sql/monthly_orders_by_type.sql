-- Monthly orders, distinct buyers and revenue per customer type, known customers only.
WITH g AS (
  SELECT date_trunc('month', o.order_date)::DATE AS month, c.customerType, count(*) AS n, count(DISTINCT o.customer_id) AS buyers,
         CAST(sum(o.total_amount) * 100 AS HUGEINT) AS amount
  FROM customer_orders o JOIN customers c ON c.customer_id = o.customer_id GROUP BY 1, 2
)
SELECT month, customerType, n::BIGINT AS order_count, buyers::BIGINT AS active_customers,
       CASE WHEN amount IS NOT NULL THEN CAST(amount AS DOUBLE) / 100 END AS monthly_revenue
FROM g ORDER BY month, customerType
