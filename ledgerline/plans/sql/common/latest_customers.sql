latest_customers AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY _ingested_at DESC, name ASC NULLS FIRST,
      email ASC NULLS FIRST, phone ASC NULLS FIRST, city ASC NULLS FIRST, created_at ASC NULLS FIRST,
      _source_system ASC NULLS FIRST) AS _rn
    FROM customers_raw) WHERE _rn = 1
)
