latest_orders AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY _ingested_at DESC, customer_id ASC NULLS FIRST,
      product_name ASC NULLS FIRST, quantity ASC NULLS FIRST, amount ASC NULLS FIRST, order_date ASC NULLS FIRST,
      created_at ASC NULLS FIRST, _source_system ASC NULLS FIRST) AS _rn
    FROM orders_raw) WHERE _rn = 1
)
