SELECT catalog, table_name, avg(row_count) AS mean_count, stddev_samp(row_count) AS std_count, count(*) AS run_count
FROM row_count_audit GROUP BY catalog, table_name
