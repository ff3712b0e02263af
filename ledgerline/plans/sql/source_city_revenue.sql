-- with: latest_customers latest_orders source_pairs
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, coalesce(city, 'Unknown'), city IS NULL) AS INTEGER)
         AS rank, coalesce(city, 'Unknown') AS city, revenue
FROM (SELECT city, CAST(sum(amount) AS DECIMAL(22,2)) AS revenue FROM customer_orders GROUP BY city)
ORDER BY rank
