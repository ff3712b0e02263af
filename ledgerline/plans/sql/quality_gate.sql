-- with: latest_customers std_customers classified_customers silver_customers latest_orders classified_orders silver_orders
SELECT check_name, entity, failed_records FROM (
  SELECT 'email_not_null' AS check_name, 'customers' AS entity,
         (SELECT count(*) FROM silver_customers WHERE email IS NULL) AS failed_records
  UNION ALL SELECT 'customer_id_unique', 'customers',
         (SELECT count(*) FROM (SELECT customer_id FROM silver_customers GROUP BY customer_id HAVING count(*) > 1))
  UNION ALL SELECT 'amount_positive', 'orders', (SELECT count(*) FROM silver_orders WHERE amount <= 0)
  UNION ALL SELECT 'order_customer_exists', 'orders',
         (SELECT count(*) FROM silver_orders o WHERE o.customer_id IS NULL
            OR NOT EXISTS (SELECT 1 FROM silver_customers c WHERE c.customer_id = o.customer_id))
) WHERE failed_records > 0
