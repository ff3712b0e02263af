daily_revenue AS (
  SELECT order_date, CAST(sum(amount) AS DECIMAL(22,2)) AS revenue, count(order_id) AS order_count,
         TIMESTAMPTZ '2025-01-01 02:00:00+00' AS _built_at
  FROM silver_orders GROUP BY order_date
)
