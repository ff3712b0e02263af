latest_customers AS (  -- here the chosen version of every extract, not only of the last one
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, _ingested_at ORDER BY name ASC NULLS FIRST,
      email ASC NULLS FIRST, phone ASC NULLS FIRST, city ASC NULLS FIRST, created_at ASC NULLS FIRST,
      _source_system ASC NULLS FIRST) AS _rn
    FROM customers_raw WHERE customer_id IS NOT NULL) WHERE _rn = 1
)
