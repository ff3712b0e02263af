WITH s AS (SELECT DISTINCT resource, metric_name, ts, value FROM resource_metrics WHERE value IS NOT NULL),
j AS (SELECT s.resource, s.value, epoch_us(s.ts) AS t, r.rule_name, r.aggregation, r.operator, r.threshold, r.severity,
             CAST(r.every_minutes AS BIGINT) * 60000000 AS e, CAST(r.window_minutes AS BIGINT) * 60000000 AS l
      FROM s JOIN alert_rules r USING (metric_name)),
w AS (SELECT *, unnest(generate_series((t // e) * e - (CAST(ceil(l / e) AS BIGINT) - 1) * e, (t // e) * e, e)) AS st FROM j),
agg AS (SELECT rule_name, resource, st, l, aggregation, operator, threshold, severity, sum(value) AS total, avg(value) AS mean
        FROM w WHERE st + l > t GROUP BY ALL)
SELECT rule_name, resource, make_timestamp(st) AS window_start, make_timestamp(st + l) AS window_end,
       CASE WHEN aggregation = 'Average' THEN mean ELSE total END AS value, severity
FROM agg
WHERE (operator = 'GreaterThan' AND (CASE WHEN aggregation = 'Average' THEN mean ELSE total END) > threshold)
   OR (operator = 'LessThan' AND (CASE WHEN aggregation = 'Average' THEN mean ELSE total END) < threshold)
