-- with: audit_anomalies
SELECT catalog, table_name, row_count, mean_count, std_count, z_score, z_score > 2.0 AS is_anomaly FROM anomalies
