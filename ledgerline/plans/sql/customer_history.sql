-- with: customer_versions std_customers
, numbered AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY _ingested_at) AS n FROM std_customers),
starts AS (
  SELECT a.* FROM numbered a LEFT JOIN numbered b ON a.customer_id = b.customer_id AND a.n = b.n + 1
  WHERE b.customer_id IS NULL OR (a.name, a.email, a.phone, a.city) IS DISTINCT FROM (b.name, b.email, b.phone, b.city))
SELECT customer_id, name, email, phone, city, _ingested_at AS valid_from,
       lead(_ingested_at) OVER (PARTITION BY customer_id ORDER BY _ingested_at) AS valid_to,
       valid_to IS NULL AS is_current
FROM starts
