-- with: latest_customers latest_orders source_pairs
SELECT CAST(row_number() OVER (ORDER BY total_spent DESC NULLS LAST, customer_id) AS INTEGER) AS rank,
       customer_id, name, total_spent, order_count
FROM (SELECT customer_id, name, CAST(sum(amount) AS DECIMAL(22,2)) AS total_spent, count(*) AS order_count
      FROM customer_orders GROUP BY customer_id, name)
QUALIFY rank <= 5 ORDER BY rank
