-- with: latest_customers std_customers classified_customers silver_customers latest_orders classified_orders silver_orders daily_revenue
SELECT order_date, revenue, order_count FROM daily_revenue ORDER BY order_date ASC NULLS FIRST
