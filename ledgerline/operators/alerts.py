"""Sliding-window metric alert rules.

Each rule names a metric, an aggregation (``Average`` or ``Total``), a
comparison and a threshold, and a window of ``window_minutes`` sliding every
``every_minutes``; windows start at whole multiples of the slide after the
epoch. Samples are assigned to every window that contains them with one
``explode`` (window length / slide windows per sample), so rules with
different window sizes run in one aggregation with map-side partial sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rules evaluated when no rule table is given:
# (rule_name, metric_name, aggregation, operator, threshold, severity, window_minutes, every_minutes)
DEFAULT_RULES = (
    ("sql_dtu_high", "dtu_consumption_percent", "Average", "GreaterThan", 80.0, 2, 15, 5),
    ("sql_failed_connections", "connection_failed", "Total", "GreaterThan", 5.0, 1, 15, 5),
    ("storage_availability", "Availability", "Average", "LessThan", 99.0, 1, 15, 5),
)
RULE_SCHEMA = ("rule_name string, metric_name string, aggregation string, operator string, threshold double, "
               "severity int, window_minutes int, every_minutes int")
ALERT_COLUMNS = ("rule_name", "resource", "window_start", "window_end", "value", "severity")
MICROS_PER_MINUTE = 60_000_000


def default_rules(spark) -> DataFrame:
    return spark.createDataFrame(list(DEFAULT_RULES), RULE_SCHEMA)


def distinct_samples(metrics: DataFrame) -> DataFrame:
    """Non-NULL samples, rows equal in resource, metric, time and value counted once."""
    return (metrics.filter(F.col("value").isNotNull())
                   .select("resource", "metric_name", F.col("ts").cast("timestamp").alias("ts"),
                           F.col("value").cast("double").alias("value"))
                   .dropDuplicates(["resource", "metric_name", "ts", "value"]))


def breached(value: Column) -> Column:
    return (F.when(F.col("operator") == "GreaterThan", value > F.col("threshold"))
             .when(F.col("operator") == "LessThan", value < F.col("threshold"))
             .otherwise(F.lit(False)))


def window_aggregates(samples: DataFrame, rules: DataFrame) -> DataFrame:
    """Per rule, resource and window: sum and count of the samples inside it."""
    every = F.col("every_minutes").cast("long") * MICROS_PER_MINUTE
    length = F.col("window_minutes").cast("long") * MICROS_PER_MINUTE
    t = F.unix_micros("ts")
    last_start = F.floor(t / every).cast("long") * every          # the latest window start <= ts
    first_start = last_start - (F.ceil(length / every).cast("long") - 1) * every
    joined = samples.join(rules.select(
        "rule_name", "metric_name", "aggregation", "operator", "threshold", "severity", "window_minutes",
        "every_minutes"), "metric_name", "inner")
    windows = (joined.withColumn("_start", F.explode(F.sequence(first_start, last_start, every)))
                     .filter(F.col("_start") + length > t))
    return windows.groupBy("rule_name", "resource", "_start").agg(
        F.sum("value").alias("_sum"), F.count("value").alias("_n"),
        F.first("aggregation").alias("aggregation"), F.first("operator").alias("operator"),
        F.first("threshold").alias("threshold"), F.first("severity").alias("severity"),
        F.first("window_minutes").alias("window_minutes"))


def metric_alerts(metrics: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per rule, resource and window whose aggregated metric breaches the rule."""
    agg = window_aggregates(distinct_samples(metrics), rules)
    value = F.when(F.col("aggregation") == "Average", F.col("_sum") / F.col("_n")).otherwise(F.col("_sum"))
    length = F.col("window_minutes").cast("long") * MICROS_PER_MINUTE
    return (agg.withColumn("value", value.cast("double"))
               .filter((F.col("_n") > 0) & breached(F.col("value")))
               .select("rule_name", "resource", F.timestamp_micros(F.col("_start")).alias("window_start"),
                       F.timestamp_micros(F.col("_start") + length).alias("window_end"), "value",
                       F.col("severity").cast("int")))
