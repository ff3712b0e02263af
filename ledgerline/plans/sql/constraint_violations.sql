-- with: latest_customers latest_orders
SELECT 'customers' AS "table", 'customer_id_not_null' AS "constraint", (SELECT count(*) FROM latest_customers WHERE customer_id IS NULL) AS violations
UNION ALL SELECT 'customers', 'name_not_null', (SELECT count(*) FROM latest_customers WHERE name IS NULL)
UNION ALL SELECT 'customers', 'name_max_200', (SELECT count(*) FROM latest_customers WHERE length(name) > 200)
UNION ALL SELECT 'customers', 'email_max_255', (SELECT count(*) FROM latest_customers WHERE length(email) > 255)
UNION ALL SELECT 'customers', 'phone_max_30', (SELECT count(*) FROM latest_customers WHERE length(phone) > 30)
UNION ALL SELECT 'customers', 'city_max_120', (SELECT count(*) FROM latest_customers WHERE length(city) > 120)
UNION ALL SELECT 'customers', 'email_unique', (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM latest_customers
          WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1))
UNION ALL SELECT 'orders', 'order_id_not_null', (SELECT count(*) FROM latest_orders WHERE order_id IS NULL)
UNION ALL SELECT 'orders', 'customer_id_not_null', (SELECT count(*) FROM latest_orders WHERE customer_id IS NULL)
UNION ALL SELECT 'orders', 'product_name_not_null', (SELECT count(*) FROM latest_orders WHERE product_name IS NULL)
UNION ALL SELECT 'orders', 'quantity_not_null', (SELECT count(*) FROM latest_orders WHERE quantity IS NULL)
UNION ALL SELECT 'orders', 'amount_not_null', (SELECT count(*) FROM latest_orders WHERE amount IS NULL)
UNION ALL SELECT 'orders', 'order_date_not_null', (SELECT count(*) FROM latest_orders WHERE order_date IS NULL)
UNION ALL SELECT 'orders', 'product_name_max_200', (SELECT count(*) FROM latest_orders WHERE length(product_name) > 200)
UNION ALL SELECT 'orders', 'quantity_positive', (SELECT count(*) FROM latest_orders WHERE quantity <= 0)
UNION ALL SELECT 'orders', 'amount_positive', (SELECT count(*) FROM latest_orders WHERE amount <= 0)
UNION ALL SELECT 'orders', 'customer_exists', (SELECT count(*) FROM latest_orders o WHERE o.customer_id IS NOT NULL
          AND NOT EXISTS (SELECT 1 FROM latest_customers c WHERE c.customer_id = o.customer_id))
