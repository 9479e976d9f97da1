-- Customers of each cohort that ordered again some months later.
WITH known AS (
  SELECT c.customerType, o.customer_id, date_trunc('month', o.order_date)::DATE AS month
  FROM customer_orders o JOIN customers c ON c.customer_id = o.customer_id
), firsts AS (SELECT customerType, customer_id, min(month) AS cohort FROM known GROUP BY ALL),
sizes AS (SELECT customerType, cohort, count(*) AS cohort_customers FROM firsts GROUP BY ALL)
SELECT f.customerType, f.cohort, datediff('month', f.cohort, k.month)::INT AS months_since, max(z.cohort_customers) AS cohort_customers,
       count(DISTINCT k.customer_id) AS active_customers, 100 * count(DISTINCT k.customer_id) / max(z.cohort_customers) AS retention_pct
FROM known k JOIN firsts f ON f.customer_id = k.customer_id
JOIN sizes z ON z.customerType = f.customerType AND z.cohort = f.cohort GROUP BY ALL
