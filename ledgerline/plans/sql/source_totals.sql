-- with: latest_customers latest_orders source_pairs
SELECT CAST(coalesce((SELECT sum(amount) FROM source_orders), 0) AS DECIMAL(22,2)) AS total_revenue,
       (SELECT count(*) FROM source_orders) AS total_orders,
       (SELECT count(*) FROM source_customers) AS total_customers
