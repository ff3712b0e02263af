-- with: latest_orders
SELECT * FROM latest_orders
