report_ts AS (SELECT * REPLACE (CAST(run_ts || 'Z' AS TIMESTAMPTZ) AS run_ts) FROM quality_report),
latest_reports AS (
  SELECT r.* FROM report_ts r JOIN (SELECT catalog, max(run_ts) AS m FROM report_ts GROUP BY catalog) x
    ON r.catalog = x.catalog AND r.run_ts = x.m
)
