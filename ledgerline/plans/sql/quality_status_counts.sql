-- with: latest_reports
SELECT catalog, status, count(*) AS checks FROM latest_reports GROUP BY catalog, status
