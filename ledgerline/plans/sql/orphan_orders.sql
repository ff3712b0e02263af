SELECT * FROM orders_raw o
WHERE o.customer_id IS NULL OR NOT EXISTS (SELECT 1 FROM customers_raw c WHERE c.customer_id = o.customer_id)
