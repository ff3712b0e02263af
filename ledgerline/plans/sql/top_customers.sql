-- with: latest_customers std_customers classified_customers silver_customers latest_orders classified_orders silver_orders customer_sales
SELECT CAST(row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, customer_id) AS INTEGER) AS rank,
       customer_id, name, total_revenue, order_count
FROM customer_sales QUALIFY rank <= 10 ORDER BY rank
