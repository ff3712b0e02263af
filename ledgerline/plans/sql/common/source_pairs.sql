source_customers AS (SELECT * FROM latest_customers WHERE customer_id IS NOT NULL),
source_orders AS (SELECT * FROM latest_orders WHERE order_id IS NOT NULL),
customer_orders AS (
  SELECT o.order_id, o.customer_id, c.name, c.city, o.amount, o.quantity, o.order_date
  FROM source_orders o JOIN source_customers c USING (customer_id)
)
