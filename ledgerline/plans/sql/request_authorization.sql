SELECT r.request_seq, r.username, u.role,
  CAST(CASE
    WHEN r.method = 'POST' AND split_part(r.path, '?', 1) = '/auth/login'
      THEN CASE WHEN u.username IS NOT NULL AND coalesce(r.login_ok, false) THEN 200 ELSE 401 END
    WHEN r.username IS NULL OR u.username IS NULL THEN 401
    WHEN ((r.method = 'POST' AND split_part(r.path, '?', 1) IN ('/customers', '/orders'))
          OR (r.method = 'PUT' AND regexp_full_match(split_part(r.path, '?', 1), '/customers/[^/]+')))
         AND NOT coalesce(u.role IN ('admin', 'data_engineer'), false) THEN 403
    WHEN r.method = 'GET' AND split_part(r.path, '?', 1) = '/auth/audit' AND NOT coalesce(u.role = 'admin', false) THEN 403
    ELSE 200 END AS INTEGER) AS auth_status
FROM api_requests r LEFT JOIN app_users u ON r.username = u.username
