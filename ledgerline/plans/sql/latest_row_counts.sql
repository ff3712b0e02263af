-- with: audit_anomalies
SELECT catalog, table_name, audit_ts, run_user, row_count FROM latest_counts
