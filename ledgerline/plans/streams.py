"""Streaming jobs run over the input folder until every file has been read.

Each keeps its tables and its checkpoint in ``state_dir`` (by default a new folder under the
shared one). Called again with the same folder, it goes on with the files that are new.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerline.plans import api
from ledgerline.plans.frames import RetailFrames
from ledgerline.plans.runs import ensure_orders, stored_orders
from ledgerline.session import DEFAULT_RUN_AT, materialize, work_dir
from ledgerline.sources.files import stream_source
from ledgerline.sources.tables import Tables
from ledgerline.streaming import alerts as alert_stream
from ledgerline.streaming.api_writes import start_writes_stream
from ledgerline.streaming.orders import start_orders_stream


def silver_orders_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Cleanse raw orders as a stream into a keyed upsert table; returns the cleansed orders."""
    frames = RetailFrames(spark, data_dir)
    tables = Tables(spark, state_dir or work_dir(spark, "silver_orders_stream"))
    customers = materialize(frames.silver_customers.select("customer_id"))
    ensure_orders(tables, frames.orders_raw, customers, DEFAULT_RUN_AT)
    source, pattern = stream_source(spark, data_dir, "orders_raw")
    start_orders_stream(spark, source, frames.orders_raw.schema, customers, tables, file_pattern=pattern).awaitTermination()
    return stored_orders(tables)


def metric_alerts_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Alerts over metric samples as they arrive (at most 7 hours late).

    Returns the alert table and the alerts of windows that later samples may still change,
    which are not stored.
    """
    frames = RetailFrames(spark, data_dir)
    tables = Tables(spark, state_dir or work_dir(spark, "metric_alerts_stream"))
    samples, rules = frames.table("resource_metrics"), frames.table("alert_rules")
    source, pattern = stream_source(spark, data_dir, "resource_metrics")
    alert_stream.start_alert_stream(spark, source, samples.schema, rules, tables, file_pattern=pattern).awaitTermination()
    stored = tables.read(alert_stream.ALERTS, alert_stream.ALERT_SCHEMA)
    return stored.unionByName(alert_stream.open_windows(tables, rules))


def api_writes_stream(spark: SparkSession, data_dir: str, at: dt.datetime = DEFAULT_RUN_AT,
                      state_dir: str | None = None) -> DataFrame:
    """Apply API requests to the stored tables in the order they arrived; returns the outcome of each write."""
    frames = RetailFrames(spark, data_dir)
    tables = Tables(spark, state_dir or work_dir(spark, "api_writes_stream"))
    api.load_source_tables(tables, frames)
    source, pattern = stream_source(spark, data_dir, "api_requests")
    start_writes_stream(spark, source, frames.table("api_requests").schema, tables, at, pattern).awaitTermination()
    return tables.read(api.OUTCOMES, "request_seq bigint, status_code int, customer_id bigint, order_id bigint")
