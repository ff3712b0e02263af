-- with: latest_customers std_customers classified_customers silver_customers latest_orders classified_orders silver_orders
SELECT check_name, entity, failed_records, CASE WHEN failed_records = 0 THEN 'PASS' ELSE 'FAIL' END AS status,
       'critical' AS severity, TIMESTAMPTZ '2025-01-01 02:00:00+00' AS run_ts
FROM (
  SELECT 1 AS k, 'email_not_null' AS check_name, 'customers' AS entity,
         (SELECT count(*) FROM silver_customers WHERE email IS NULL) AS failed_records
  UNION ALL SELECT 2, 'customer_id_unique', 'customers',
         (SELECT count(*) FROM (SELECT customer_id FROM silver_customers GROUP BY customer_id HAVING count(*) > 1))
  UNION ALL SELECT 3, 'amount_positive', 'orders', (SELECT count(*) FROM silver_orders WHERE amount <= 0)
  UNION ALL SELECT 4, 'order_customer_exists', 'orders',
         (SELECT count(*) FROM silver_orders o WHERE o.customer_id IS NULL
            OR NOT EXISTS (SELECT 1 FROM silver_customers c WHERE c.customer_id = o.customer_id))
) ORDER BY k
