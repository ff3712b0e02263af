silver_customers AS (
  SELECT * EXCLUDE (_quarantine_reason) REPLACE (CASE WHEN city IS NULL OR city = '' THEN 'Unknown' ELSE city END AS city)
  FROM classified_customers WHERE _quarantine_reason IS NULL
)
