-- with: latest_reports
, cats AS (SELECT catalog FROM health_predictions UNION SELECT catalog FROM quality_report),
newest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY catalog ORDER BY predicted_at DESC, risk_score DESC) AS rn
                          FROM health_predictions) WHERE rn = 1),
risk AS (SELECT c.catalog, coalesce(n.risk_level, 'LOW') AS level, CAST(coalesce(trunc(n.risk_score), 0) AS INTEGER) AS s
         FROM cats c LEFT JOIN newest n USING (catalog)),
fails AS (SELECT catalog, count(*) AS f,
                 string_agg(check_name || ' failed (' || failed_records || ' records)', '; '
                            ORDER BY check_name, failed_records, check_name || ' failed (' || failed_records || ' records)') AS detail
          FROM latest_reports WHERE status = 'FAIL' GROUP BY catalog),
both_ AS (SELECT r.*, CAST(coalesce(f.f, 0) AS INTEGER) AS f, f.detail FROM risk r LEFT JOIN fails f USING (catalog)),
new AS (
  SELECT catalog, 0 AS kind, CASE WHEN f >= 2 THEN 'CRITICAL' ELSE 'HIGH' END AS severity, 'DataQuality' AS source,
         f || ' data quality check(s) failed' AS title, detail, s, f FROM both_ WHERE f > 0
  UNION ALL
  SELECT catalog, 1, level, 'PredictiveMaintenance',
         CASE WHEN level = 'HIGH' THEN 'Pipeline health risk score is ' || s || '/100'
              ELSE 'Pipeline health risk score elevated: ' || s || '/100' END,
         CASE WHEN level = 'HIGH' THEN 'Risk level: HIGH. Anomalies or DQ degradation detected. Review gold.pipeline_health_predictions for details.'
              ELSE 'Risk level: MEDIUM. Monitor closely.' END, s, f
  FROM both_ WHERE level IN ('HIGH', 'MEDIUM'))
SELECT catalog, (SELECT coalesce(max(incident_id), 0) FROM incidents) + row_number() OVER (ORDER BY catalog, kind) AS incident_id,
       TIMESTAMPTZ '2025-01-01 02:00:00+00' AS detected_at, severity, source, title, detail, 'OPEN' AS status,
       CAST(s AS INTEGER) AS risk_score, CAST(f AS INTEGER) AS dq_fail_count
FROM new
