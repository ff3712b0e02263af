classified_customers AS (
  SELECT *, CASE
      WHEN email IS NULL THEN 'email_null'
      WHEN NOT regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?')
        THEN 'email_invalid_format'
      WHEN customer_id IS NULL THEN 'customer_id_null' END AS _quarantine_reason
  FROM std_customers
)
