"""Infrastructure alert jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators.alerts import metric_alerts as evaluate
from ledgerline.sources.files import load_table


def metric_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every breaching rule, resource and sliding window over the metric samples."""
    return evaluate(load_table(spark, data_dir, "resource_metrics"), load_table(spark, data_dir, "alert_rules"))
