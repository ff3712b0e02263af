-- with: latest_customers std_customers classified_customers silver_customers latest_orders classified_orders silver_orders customer_sales city_revenue daily_revenue
SELECT TIMESTAMPTZ '2025-01-01 02:00:00+00' AS audit_ts, 'unknown' AS run_user, table_name, row_count FROM (
  SELECT 1 AS k, 'bronze.customers_raw' AS table_name, (SELECT count(*) FROM customers_raw) AS row_count
  UNION ALL SELECT 2, 'bronze.orders_raw', (SELECT count(*) FROM orders_raw)
  UNION ALL SELECT 3, 'silver.customers', (SELECT count(*) FROM silver_customers)
  UNION ALL SELECT 4, 'silver.customers_quarantine', (SELECT count(*) FROM classified_customers WHERE _quarantine_reason IS NOT NULL)
  UNION ALL SELECT 5, 'silver.orders', (SELECT count(*) FROM silver_orders)
  UNION ALL SELECT 6, 'silver.orders_quarantine', (SELECT count(*) FROM classified_orders WHERE _quarantine_reason IS NOT NULL)
  UNION ALL SELECT 7, 'gold.customer_sales', (SELECT count(*) FROM customer_sales)
  UNION ALL SELECT 8, 'gold.city_revenue', (SELECT count(*) FROM city_revenue)
  UNION ALL SELECT 9, 'gold.daily_revenue', (SELECT count(*) FROM daily_revenue)
) ORDER BY k
