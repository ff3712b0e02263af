-- with: latest_customers std_customers classified_customers silver_customers
SELECT * REPLACE (
  CASE WHEN email IS NULL OR strpos(email, '@') = 0 THEN NULL ELSE '***@' || split_part(email, '@', 2) END AS email,
  CASE WHEN phone IS NULL THEN NULL ELSE '******' || right(phone, 4) END AS phone)
FROM silver_customers WHERE city IN ('Chennai', 'Bangalore', 'Hyderabad')
