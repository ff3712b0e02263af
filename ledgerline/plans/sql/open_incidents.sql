SELECT catalog, CAST(row_number() OVER (PARTITION BY catalog ORDER BY detected_at DESC, incident_id DESC) AS INTEGER) AS rank,
       incident_id, detected_at, severity, source, title, status
FROM incidents WHERE status = 'OPEN' QUALIFY rank <= 10
