-- with: latest_customers std_customers classified_customers silver_customers latest_orders classified_orders
SELECT order_date,
       CAST(coalesce(sum(amount) FILTER (order_id IS NOT NULL), 0) AS DECIMAL(22,2)) AS source_revenue,
       CAST(coalesce(sum(amount) FILTER (order_id IS NOT NULL AND _quarantine_reason = 'amount_not_positive'), 0) AS DECIMAL(22,2)) AS bad_amount,
       CAST(coalesce(sum(amount) FILTER (order_id IS NOT NULL AND _quarantine_reason = 'quantity_not_positive'), 0) AS DECIMAL(22,2)) AS bad_quantity,
       CAST(coalesce(sum(amount) FILTER (order_id IS NOT NULL AND _quarantine_reason = 'customer_id_not_found'), 0) AS DECIMAL(22,2)) AS no_customer,
       CAST(coalesce(sum(amount) FILTER (order_id IS NULL AND _quarantine_reason IS NULL), 0) AS DECIMAL(22,2)) AS without_id,
       CAST(coalesce(sum(amount) FILTER (_quarantine_reason IS NULL), 0) AS DECIMAL(22,2)) AS mart_revenue
FROM classified_orders GROUP BY order_date
