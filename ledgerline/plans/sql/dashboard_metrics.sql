-- with: latest_customers latest_orders source_pairs
, top AS (
  SELECT CAST(row_number() OVER (ORDER BY total_spent DESC NULLS LAST, customer_id) AS INTEGER) AS rank,
         customer_id, name, total_spent, order_count
  FROM (SELECT customer_id, name, CAST(sum(amount) AS DECIMAL(22,2)) AS total_spent, count(*) AS order_count
        FROM customer_orders GROUP BY customer_id, name)
  QUALIFY rank <= 5
), cities AS (
  SELECT row_number() OVER (ORDER BY revenue DESC NULLS LAST, coalesce(city, 'Unknown'), city IS NULL) AS rank,
         coalesce(city, 'Unknown') AS city, revenue
  FROM (SELECT city, CAST(sum(amount) AS DECIMAL(22,2)) AS revenue FROM customer_orders GROUP BY city)
)
SELECT CAST(coalesce((SELECT sum(amount) FROM source_orders), 0) AS DECIMAL(22,2)) AS total_revenue,
       (SELECT count(*) FROM source_orders) AS total_orders,
       (SELECT count(*) FROM source_customers) AS total_customers,
       coalesce((SELECT list({'customer_id': customer_id, 'name': name, 'total_spent': total_spent,
                              'order_count': order_count} ORDER BY rank) FROM top), []) AS top_customers,
       coalesce((SELECT list({'city': city, 'revenue': revenue} ORDER BY rank) FROM cities), []) AS revenue_by_city
