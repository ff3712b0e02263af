WITH roles AS (
  SELECT username, role, CASE role WHEN 'admin' THEN 'admins' WHEN 'data_engineer' THEN 'data_engineers'
                                   WHEN 'analyst' THEN 'analysts' END AS group_name
  FROM app_users u WHERE id = (SELECT min(id) FROM app_users WHERE username = u.username)
),
held AS (SELECT DISTINCT username, group_name FROM group_members WHERE group_name IN ('admins', 'data_engineers', 'analysts')),
found AS (
  SELECT username, group_name, 'missing' AS finding FROM (SELECT username, group_name FROM roles WHERE group_name IS NOT NULL EXCEPT FROM held)
  UNION ALL
  SELECT username, group_name, 'excess' FROM (FROM held EXCEPT SELECT username, group_name FROM roles)
)
SELECT f.*, (SELECT any_value(role) FROM roles r WHERE r.username = f.username) AS role,
       (SELECT max(created_at) FROM activity_log a WHERE a.username = f.username AND status_code < 400) AS last_active
FROM found f
