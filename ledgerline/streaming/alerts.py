"""Metric alerts over a stream of samples that may arrive late.

A sample counts when it arrives at most ``lateness`` after its own time. So a window is closed
once something has arrived that much after its end: no sample that counts can change it then.
Each batch stores its samples, and the alerts of the windows that it closes are appended to the
alert table. Both are partitions of the batch, so a batch that is repeated after a stop neither
loses nor repeats an alert.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerline.operators.alerts import metric_alerts
from ledgerline.session import ts_lit
from ledgerline.sources.tables import Tables

DEFAULT_LATENESS_HOURS = 7

SAMPLES, ALERTS, PROGRESS = "metrics.samples", "metrics.alerts", "metrics.closed_windows"
ALERT_SCHEMA = ("rule_name string, resource string, window_start timestamp, window_end timestamp, value double, "
                "severity int")
START = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def counted_samples(samples: DataFrame, lateness_hours: int = DEFAULT_LATENESS_HOURS) -> DataFrame:
    """Samples that arrived at most ``lateness_hours`` after their time."""
    ts = F.col("ts").cast("timestamp")
    return samples.filter(F.col("arrived_at").cast("timestamp") <= ts + F.expr(f"INTERVAL {lateness_hours} HOURS"))


def _closed_until(progress: DataFrame) -> dt.datetime:
    """End of the last closed window, from one row per batch."""
    micros = progress.agg(F.max(F.unix_micros("closed_until"))).first()[0]
    return START + dt.timedelta(microseconds=micros or 0)


def alerts_after(samples: DataFrame, rules: DataFrame, closed: dt.datetime) -> DataFrame:
    """Alerts of windows that end after ``closed``. Only samples that such a window may hold are read."""
    longest = rules.agg(F.max("window_minutes")).first()[0] or 0
    recent = samples.where(F.col("ts") >= ts_lit(closed - dt.timedelta(minutes=longest)))
    return metric_alerts(recent, rules).where(F.col("window_end") > ts_lit(closed))


def add_samples(tables: Tables, batch: DataFrame, rules: DataFrame, run: str,
                lateness_hours: int = DEFAULT_LATENESS_HOURS) -> None:
    """Store a batch of samples and the alerts of all windows that it closes."""
    before = _closed_until(tables.other_runs(PROGRESS, run, "closed_until timestamp"))
    reach = F.max(F.col("arrived_at").cast("timestamp")) - F.expr(f"INTERVAL {lateness_hours} HOURS")
    tables.once(SAMPLES, run, lambda: counted_samples(batch, lateness_hours))
    now = _closed_until(tables.once(PROGRESS, run, lambda: batch.agg(reach.alias("closed_until"))))
    tables.once(ALERTS, run, lambda: alerts_after(tables.read(SAMPLES), rules, before).where(F.col("window_end") <= ts_lit(now)))


def start_alert_stream(spark: SparkSession, source: str, schema, rules: DataFrame, tables: Tables,
                       lateness_hours: int = DEFAULT_LATENESS_HOURS, available_now: bool = True,
                       file_pattern: str | None = None) -> StreamingQuery:
    """Append the alerts of closed windows to the alert table. Samples are read from the folder ``source``
    (only names matching ``file_pattern`` when given). The checkpoint lies with the tables."""
    reader = spark.readStream.schema(schema)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    writer = (reader.parquet(source).writeStream
              .foreachBatch(lambda batch, number: add_samples(tables, batch, rules, f"batch{number:09d}", lateness_hours))
              .option("checkpointLocation", f"{tables.root}/_samples_checkpoint"))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def open_windows(tables: Tables, rules: DataFrame) -> DataFrame:
    """Alerts as they stand of the windows that are not closed yet."""
    if not tables.exists(SAMPLES):
        return tables.spark.createDataFrame([], ALERT_SCHEMA)
    return alerts_after(tables.read(SAMPLES), rules, _closed_until(tables.read(PROGRESS, "closed_until timestamp")))
