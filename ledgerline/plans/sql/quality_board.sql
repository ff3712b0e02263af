-- with: latest_reports
SELECT catalog, CAST(row_number() OVER (PARTITION BY catalog ORDER BY status DESC, check_name, failed_records DESC,
         entity, severity) AS INTEGER) AS rank,
       check_name, entity, status, failed_records, severity, run_ts
FROM latest_reports
