WITH cats AS (SELECT catalog FROM health_predictions UNION SELECT catalog FROM quality_report),
newest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY catalog ORDER BY predicted_at DESC, risk_score DESC) AS rn
                          FROM health_predictions) WHERE rn = 1)
SELECT c.catalog, coalesce(n.risk_level, 'LOW') AS risk_level, CAST(coalesce(trunc(n.risk_score), 0) AS INTEGER) AS risk_score
FROM cats c LEFT JOIN newest n USING (catalog)
