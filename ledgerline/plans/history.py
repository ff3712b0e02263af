"""Jobs that follow customers, orders and row counts over many nights, or carry a change through all tables.

Each writes its tables to ``state_dir``, by default a new folder under the shared one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import cleanse, history, marts, people
from ledgerline.operators import monitoring as mon
from ledgerline.operators.ingest import ingest_raw
from ledgerline.plans import api, runs
from ledgerline.plans.frames import RetailFrames
from ledgerline.session import DEFAULT_RUN_AT, materialize, work_dir
from ledgerline.sources.files import source_extract
from ledgerline.sources.tables import Tables

# Nights whose histories are written.
REPLAYED = "gold.replayed_nights"


def customer_history(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Which name, e-mail, phone and city every customer had at which time."""
    tables = Tables(spark, state_dir or work_dir(spark, "customer_history"))
    return tables.replace(history.customer_history(RetailFrames(spark, data_dir).customers_raw), "silver.customer_history")


def _end_of(night: str) -> Column:
    """Midnight (UTC) after a night, when all its extracts are in."""
    return F.timestamp_micros((F.unix_date(F.col(night)) + 1).cast("long") * 86_400_000_000)


def nightly_history_backfill(spark: SparkSession, data_dir: str, catalog: str = runs.DEFAULT_CATALOG,
                             run_user: str = "backfill", state_dir: str | None = None) -> DataFrame:
    """Row counts and anomalies of every past night, from the dated extracts.

    Counts, health predictions (all quality checks passing, as cleansing ensures) and incidents are
    appended to the histories for nights that aren't there yet.
    """
    frames = RetailFrames(spark, data_dir)
    tables = Tables(spark, state_dir or work_dir(spark, "nightly_history_backfill"))
    counted = materialize(history.nightly_anomalies(history.nightly_row_counts(frames.customers_raw, frames.orders_raw)))
    new = counted.join(tables.read(REPLAYED, "night date"), "night", "left_anti")
    first = new.agg(F.min("night")).first()[0]
    if first is not None:
        # Named by its first night, a run that was stopped is written again in the same place.
        run, name = f"from-{first}", F.lit(catalog).alias("catalog")
        tables.write_run(new.select(name, _end_of("night").alias("audit_ts"), F.lit(run_user).alias("run_user"), "table_name",
                                    "row_count"), runs.AUDIT_LOG, run)
        nights = new.select("night").distinct()
        passing = nights.select("night", F.lit(100.0).alias("dq_pass_rate"), F.lit(0).alias("dq_fail_count"))
        health = materialize(mon.health_scores(passing, new, "night").withColumn("predicted_at", _end_of("night")))
        tables.write_run(health.select(name, "predicted_at", *[c for c in health.columns if c not in ("night", "predicted_at")]),
                         runs.PREDICTIONS, run)
        no_report = spark.createDataFrame([], runs.QUALITY_SCHEMA.replace("catalog string", "night date"))
        earlier = tables.other_runs(runs.INCIDENTS, run, runs.INCIDENT_SCHEMA)
        raised = mon.incident_log(no_report, health, earlier, DEFAULT_RUN_AT, by="night").withColumn("detected_at", _end_of("night"))
        tables.write_run(raised.select(name, *[c for c in raised.columns if c != "night"]), runs.INCIDENTS, run)
        tables.write_run(nights, REPLAYED, run)
    return counted.select("night", "table_name", "row_count", "z_score", "is_anomaly")


def merge_duplicate_customers(spark: SparkSession, data_dir: str, at: dt.datetime = DEFAULT_RUN_AT,
                              state_dir: str | None = None) -> DataFrame:
    """Merge cleansed customers who share an e-mail into the one with the smallest id, with their orders.

    Writes the cleansed customers and orders and the customer sales mart as they are after it. Returns
    each customer who was merged away and what moved.
    """
    frames = RetailFrames(spark, data_dir, at)
    tables = Tables(spark, state_dir or work_dir(spark, "merge_duplicate_customers"))
    customers, orders = materialize(frames.silver_customers), materialize(frames.silver_orders)
    duplicates = materialize(people.duplicate_customers(customers))
    left = tables.replace(customers.join(duplicates, "customer_id", "left_anti"), "silver.customers")
    moved = tables.replace(people.move_orders(orders, duplicates), "silver.orders")
    tables.replace(marts.customer_sales(moved, left, at), "gold.customer_sales")
    return people.moved_totals(orders, duplicates)


def api_writes_to_marts(spark: SparkSession, data_dir: str, at: dt.datetime = DEFAULT_RUN_AT,
                        state_dir: str | None = None) -> DataFrame:
    """Apply all API requests and those of the service desk, rebuild all tables, and return what changed in the
    customer sales mart."""
    frames = RetailFrames(spark, data_dir, at)
    tables = Tables(spark, state_dir or work_dir(spark, "api_writes_to_marts"))
    api.load_source_tables(tables, frames)

    def sales() -> DataFrame:
        customers = cleanse.silver_customers(ingest_raw(tables.read(api.CUSTOMERS), at))
        return marts.customer_sales(cleanse.silver_orders(ingest_raw(tables.read(api.ORDERS), at), customers), customers, at)

    # Kept with the tables, since a call that is repeated must compare with the same state.
    before = tables.once("api.sales_before", "first", sales)
    for requests in ("api_requests", "desk_requests"):
        api.apply_requests(tables, frames.table(requests), at, requests)
    runs.build_layers(tables, tables.read(api.CUSTOMERS), tables.read(api.ORDERS), at)
    compared = ("name", "city", "total_revenue", "order_count")
    old = before.select("customer_id", F.struct(*compared).alias("before"))
    new = tables.read("gold.customer_sales").join(old, "customer_id", "left")
    change = F.col("total_revenue") - F.coalesce("before.total_revenue", F.lit(0))
    return new.where(~F.struct(*compared).eqNullSafe(F.col("before"))).select(
        "customer_id", *compared, change.cast(marts.MONEY).alias("revenue_change"))
