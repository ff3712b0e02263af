SELECT * FROM activity_log ORDER BY id DESC LIMIT 200
