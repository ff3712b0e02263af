-- with: latest_reports audit_anomalies
, cats AS (SELECT catalog FROM quality_report UNION SELECT catalog FROM row_count_audit),
summary AS (SELECT catalog, count(*) AS checks, count(*) FILTER (WHERE status = 'PASS') AS passed,
                   count(*) FILTER (WHERE status = 'FAIL') AS failed FROM latest_reports GROUP BY catalog),
rates AS (SELECT c.catalog, coalesce(100.0 * s.passed / s.checks, 100.0) AS dq_pass_rate,
                 CAST(coalesce(s.failed, 0) AS INTEGER) AS f FROM cats c LEFT JOIN summary s USING (catalog)),
items AS (SELECT catalog, count(*) AS a,
                 string_agg(table_name || ': count=' || row_count || ' z=' || printf('%.2f', round(z_score, 2)), '; '
                            ORDER BY table_name) AS txt
          FROM anomalies WHERE z_score > 2.0 GROUP BY catalog),
scored AS (SELECT r.*, CAST(coalesce(i.a, 0) AS INTEGER) AS a, i.txt,
                  CAST(least(30 * coalesce(i.a, 0) + 20 * r.f, 100) AS DOUBLE) AS risk_score
           FROM rates r LEFT JOIN items i USING (catalog))
SELECT catalog, TIMESTAMPTZ '2025-01-01 02:00:00+00' AS predicted_at, risk_score,
       CASE WHEN risk_score >= 70 THEN 'HIGH' WHEN risk_score >= 40 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level,
       dq_pass_rate, a AS anomaly_count, f AS dq_fail_count,
       CASE WHEN risk_score < 40 THEN 'Pipeline health is normal. No action required.'
            ELSE (CASE WHEN risk_score >= 70 THEN 'Immediate attention required. ' ELSE 'Monitor closely. ' END)
                 || (CASE WHEN a > 0 THEN 'Anomalies: ' || txt || '. ' ELSE '' END)
                 || (CASE WHEN f > 0 THEN f || ' DQ check(s) failing.' ELSE '' END) END AS recommendation
FROM scored
