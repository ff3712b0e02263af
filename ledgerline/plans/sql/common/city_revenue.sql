city_revenue AS (
  SELECT coalesce(c.city, 'Unknown') AS city, CAST(sum(o.amount) AS DECIMAL(22,2)) AS revenue,
         count(o.order_id) AS order_count, TIMESTAMPTZ '2025-01-01 02:00:00+00' AS _built_at
  FROM silver_orders o LEFT JOIN silver_customers c USING (customer_id)
  GROUP BY 1
)
