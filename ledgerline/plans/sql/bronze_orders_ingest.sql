SELECT order_id, customer_id, product_name, quantity, amount, order_date, created_at, TIMESTAMPTZ '2025-01-01 02:00:00+00' AS _ingested_at,
       'crm_primary' AS _source_system
FROM orders_raw
