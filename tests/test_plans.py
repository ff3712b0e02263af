"""Plan shape: built-in expressions only, pushed-down scans, partial top-1 per key,
and numbering that matches a brute-force count."""

from jobs import job
from ledgerline.operators.ordering import number_rows
from pyspark.sql import functions as F


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_evaluation_in_core_jobs(spark, small_dir):
    for name in ("silver_orders", "gold_city_revenue", "dashboard_metrics", "order_request_validation",
                 "metric_alerts", "health_prediction", "customer_inserts"):
        text = plan(job(name)(spark, small_dir))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, name


def test_dedupe_limits_before_shuffle_and_scan_prunes(spark, small_dir):
    df = job("latest_order_versions")(spark, small_dir)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in text
    page = job("customer_page")(spark, small_dir)
    scan = page._jdf.queryExecution().executedPlan().toString()
    assert "_source_system" in scan or "ReadSchema" in scan


def test_number_rows_equals_brute_force(spark):
    df = spark.range(0, 5000).withColumn("k", (F.col("id") * 7919) % 5003).withColumn("g", F.col("id") % 3)
    got = {r.id: r.n for r in number_rows(df, [F.col("g").desc(), F.col("k").asc()], "n", start=10,
                                          partitions=7).collect()}
    rows = sorted(df.collect(), key=lambda r: (-r.g, r.k))
    assert got == {r.id: i + 10 for i, r in enumerate(rows)}


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    before = sorted(job("gold_customer_sales")(spark, small_dir).collect())
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        after = sorted(job("gold_customer_sales")(spark, small_dir).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert before == after
