audit_ts AS (SELECT * REPLACE (CAST(audit_ts || 'Z' AS TIMESTAMPTZ) AS audit_ts) FROM row_count_audit),
latest_counts AS (
  SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY catalog, table_name
      ORDER BY audit_ts DESC, row_count DESC, run_user ASC) AS _rn FROM audit_ts) WHERE _rn = 1
),
count_stats AS (
  SELECT catalog, table_name, avg(row_count) AS mean_count, stddev_samp(row_count) AS std_count,
         count(*) AS run_count FROM row_count_audit GROUP BY catalog, table_name
),
anomalies AS (
  SELECT l.catalog, l.table_name, l.row_count, s.mean_count, s.std_count,
         CASE WHEN s.std_count > 0 THEN abs(l.row_count - s.mean_count) / s.std_count ELSE 0.0 END AS z_score
  FROM latest_counts l JOIN count_stats s USING (catalog, table_name)
)
