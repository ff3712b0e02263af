customer_sales AS (
  SELECT o.customer_id, CAST(sum(o.amount) AS DECIMAL(22,2)) AS total_revenue, count(o.order_id) AS order_count,
         CAST(sum(o.amount) AS DOUBLE) / count(*) AS avg_order_value, c.name, c.city,
         TIMESTAMPTZ '2025-01-01 02:00:00+00' AS _built_at
  FROM silver_orders o LEFT JOIN silver_customers c USING (customer_id)
  GROUP BY o.customer_id, c.name, c.city
)
