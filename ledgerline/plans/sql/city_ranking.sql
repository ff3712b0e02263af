-- with: latest_customers std_customers classified_customers silver_customers latest_orders classified_orders silver_orders city_revenue
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, city) AS INTEGER) AS rank, city, revenue, order_count
FROM city_revenue ORDER BY rank
