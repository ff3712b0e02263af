SELECT DISTINCT email,
  coalesce(regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}(\r\n|[\n\r\x{85}\x{2028}\x{2029}])?'),
           false) AS is_valid
FROM customers_raw
