-- with: latest_reports
SELECT catalog, count(*) AS checks, count(*) FILTER (WHERE status = 'PASS') / count(*) AS pass_ratio
FROM latest_reports GROUP BY catalog
