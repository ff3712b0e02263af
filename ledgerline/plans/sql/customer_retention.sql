-- with: latest_customers std_customers classified_customers silver_customers latest_orders classified_orders silver_orders
, won AS (SELECT customer_id, CAST(date_trunc('month', min(order_date)) AS DATE) AS cohort_month FROM silver_orders GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM won WHERE cohort_month IS NOT NULL GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, order_date) AS INT) AS month_no, cohort_size,
       count(DISTINCT customer_id) AS buyers, count(DISTINCT customer_id) / cohort_size AS retention,
       CAST(sum(amount) AS DECIMAL(22,2)) AS revenue
FROM silver_orders JOIN won USING (customer_id) JOIN sizes USING (cohort_month)
WHERE order_date IS NOT NULL GROUP BY 1, 2, 3
