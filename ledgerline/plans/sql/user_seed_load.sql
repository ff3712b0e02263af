SELECT id, username, role, created_at FROM app_users
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM app_users) + row_number() OVER (ORDER BY k) AS id, username, role, TIMESTAMPTZ '2025-01-01 02:00:00+00'
FROM (VALUES (1, 'admin', 'admin'), (2, 'engineer', 'data_engineer'), (3, 'analyst', 'analyst')) s(k, username, role)
WHERE username NOT IN (SELECT username FROM app_users WHERE username IS NOT NULL)
