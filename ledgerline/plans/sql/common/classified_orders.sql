classified_orders AS (
  SELECT * REPLACE (trim(product_name, ' ') AS product_name), CASE
      WHEN NOT coalesce(amount > 0, false) THEN 'amount_not_positive'
      WHEN NOT coalesce(quantity > 0, false) THEN 'quantity_not_positive'
      WHEN customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM silver_customers) THEN 'customer_id_not_found'
    END AS _quarantine_reason
  FROM latest_orders
)
