std_customers AS (
  SELECT * REPLACE (
    CASE WHEN name IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(lower(trim(name, ' ')), ' '),
      lambda w: upper(w[1]) || w[2:]), ' ') END AS name,
    CASE WHEN city IS NULL THEN NULL ELSE array_to_string(list_transform(string_split(lower(trim(city, ' ')), ' '),
      lambda w: upper(w[1]) || w[2:]), ' ') END AS city,
    lower(trim(email, ' ')) AS email,
    regexp_replace(phone, '[^0-9]', '', 'g') AS phone)
  FROM latest_customers
)
