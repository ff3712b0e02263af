SELECT customer_id, name, email, phone, city, created_at, TIMESTAMPTZ '2025-01-01 02:00:00+00' AS _ingested_at, 'crm_primary' AS _source_system
FROM customers_raw
