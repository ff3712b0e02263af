-- with: latest_reports
, cats AS (SELECT catalog FROM quality_report UNION SELECT catalog FROM row_count_audit),
summary AS (SELECT catalog, count(*) AS checks, count(*) FILTER (WHERE status = 'PASS') AS passed,
                   count(*) FILTER (WHERE status = 'FAIL') AS failed FROM latest_reports GROUP BY catalog)
SELECT c.catalog, coalesce(100.0 * s.passed / s.checks, 100.0) AS dq_pass_rate,
       CAST(coalesce(s.failed, 0) AS INTEGER) AS dq_fail_count
FROM cats c LEFT JOIN summary s USING (catalog)
