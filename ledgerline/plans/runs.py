"""Jobs that write: the nightly run of one catalog and the incremental order merge."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import cleanse, marts
from ledgerline.operators import monitoring as mon
from ledgerline.operators import quality as q
from ledgerline.operators.dedupe import latest_order_versions
from ledgerline.operators.history import extract_day
from ledgerline.operators.ingest import DEFAULT_SOURCE_SYSTEM, ingest_raw
from ledgerline.plans.frames import RetailFrames
from ledgerline.session import DEFAULT_RUN_AT, ts_lit, work_dir
from ledgerline.sources.files import source_extract
from ledgerline.sources.jdbc import with_retries
from ledgerline.sources.tables import Tables

DEFAULT_CATALOG = "shop000000"

# The quality report, and history tables with their schemas.
AUDIT_LOG = "gold.audit_log"
QUALITY_REPORT = "gold.data_quality_report"
QUALITY_HISTORY = "gold.data_quality_history"
PREDICTIONS = "gold.pipeline_health_predictions"
INCIDENTS = "gold.incidents"
AUDIT_SCHEMA = "catalog string, audit_ts timestamp, run_user string, table_name string, row_count bigint"
QUALITY_SCHEMA = ("catalog string, check_name string, entity string, failed_records bigint, status string, "
                  "severity string, run_ts timestamp")
PREDICTION_SCHEMA = ("catalog string, predicted_at timestamp, risk_score double, risk_level string, "
                     "dq_pass_rate double, anomaly_count int, dq_fail_count int, recommendation string")
INCIDENT_SCHEMA = ("catalog string, incident_id bigint, detected_at timestamp, severity string, source string, "
                   "title string, detail string, status string, risk_score int, dq_fail_count int")


def run_id(at: dt.datetime) -> str:
    return at.astimezone(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")


def build_layers(tables: Tables, customers_source: DataFrame, orders_source: DataFrame, at: dt.datetime,
                 source_system: str = DEFAULT_SOURCE_SYSTEM) -> tuple[DataFrame, DataFrame]:
    """Replace the raw tables with an extract, then all tables derived from them. Each reads what the one
    before wrote. Returns the cleansed customers and orders."""
    # The extract is retried as a unit.
    for name, source in (("bronze.customers_raw", customers_source), ("bronze.orders_raw", orders_source)):
        with_retries(lambda s=source, n=name: tables.replace(ingest_raw(s, at, source_system), n))
    # Rows are classified once; kept and rejected ones are read from that.
    classified = tables.replace(cleanse.classify_customers(tables.read("bronze.customers_raw")), "silver.customers_classified")
    customers = tables.replace(cleanse.label_unknown_city(cleanse.kept(classified)), "silver.customers")
    tables.replace(cleanse.rejected(classified, at), "silver.customers_quarantine")
    classified = tables.replace(cleanse.classify_orders(tables.read("bronze.orders_raw"), customers), "silver.orders_classified")
    orders = tables.replace(cleanse.kept(classified), "silver.orders")
    tables.replace(cleanse.rejected(classified, at), "silver.orders_quarantine")
    tables.replace(marts.customer_sales(orders, customers, at), "gold.customer_sales")
    tables.replace(marts.city_revenue(orders, customers, at), "gold.city_revenue")
    tables.replace(marts.daily_revenue(orders, at), "gold.daily_revenue")
    return customers, orders


def run_pipeline(tables: Tables, customers_source: DataFrame, orders_source: DataFrame,
                 at: dt.datetime, catalog: str, run_user: str | None = None, fail_on_critical: bool = True,
                 source_system: str = DEFAULT_SOURCE_SYSTEM, take_over: bool = False) -> DataFrame:
    """The nightly run: ingest -> cleanse -> marts -> quality report and gate -> audit ->
    health score -> incidents, each stage reading what the previous one wrote.

    Snapshots are replaced, histories get a partition for this run (a rerun replaces it). One run
    works on the tables at a time; ``take_over`` goes on after a run that was killed. The incident
    stage runs even when an earlier stage failed; the failure is re-raised afterwards. Returns the
    one-row run summary.
    """
    rid = run_id(at)
    failure: Exception | None = None
    own = lambda name, schema: tables.read(name, schema).where(F.col("catalog") == catalog)
    with tables.single_run(rid, take_over):
        try:
            customers, orders = build_layers(tables, customers_source, orders_source, at, source_system)
            # The quality report is saved before its verdict.
            report = tables.replace(q.data_quality_report(customers, orders, at), QUALITY_REPORT)
            tables.write_run(report.withColumn("catalog", F.lit(catalog)), QUALITY_HISTORY, rid)
            q.quality_gate(report, fail_on_critical)
            audited = [(n, tables.read(n) if tables.exists(n) else None) for n in mon.AUDITED_TABLES]
            audit = mon.audit_row_counts(audited, run_user, at).withColumn("catalog", F.lit(catalog))
            tables.write_run(audit, AUDIT_LOG, rid, new_columns=True)
            # The health score covers the history including this run.
            health = mon.health_prediction(own(AUDIT_LOG, AUDIT_SCHEMA), own(QUALITY_HISTORY, QUALITY_SCHEMA), at)
            tables.write_run(health, PREDICTIONS, rid)
        except Exception as exc:
            failure = exc
        finally:
            # Incidents come from the new report, if it was saved, and the newest stored prediction.
            earlier = tables.other_runs(INCIDENTS, rid, INCIDENT_SCHEMA).where(F.col("catalog") == catalog)
            new = mon.incident_log(own(QUALITY_HISTORY, QUALITY_SCHEMA), own(PREDICTIONS, PREDICTION_SCHEMA), earlier, at)
            raised = tables.write_run(new, INCIDENTS, rid, new_columns=True)
    if failure is not None:
        raise failure
    return _summary(own(PREDICTIONS, PREDICTION_SCHEMA), tables.read(QUALITY_REPORT), raised)


def _summary(predictions: DataFrame, report: DataFrame, raised: DataFrame) -> DataFrame:
    risk = mon.latest_prediction(predictions, predictions.select("catalog")).first()
    rate = report.agg(F.try_divide(F.count_if(F.col("status") == "PASS") * 100.0, F.count(F.lit(1)))).first()[0]
    new = [r.severity for r in raised.orderBy("incident_id").select("severity").collect()]
    row = (risk.risk_level if risk else "LOW", risk.risk_score if risk else 0,
           float(rate) if rate is not None else 100.0, len(new), new[0] if new else "HEALTHY")
    return report.sparkSession.createDataFrame([row], "risk_level string, risk_score int, dq_pass_rate double, "
                                                      "incidents_raised int, status string")


def seed_histories(tables: Tables, frames: RetailFrames, catalog: str) -> None:
    """Load one catalog's past histories (ISO text times read as UTC), unless they are there."""
    own = F.col("catalog") == catalog
    for name, rows in ((AUDIT_LOG, mon.with_audit_time(frames.table("row_count_audit"))),
                       (QUALITY_HISTORY, q.with_run_time(frames.table("quality_report"))),
                       (PREDICTIONS, frames.table("health_predictions")), (INCIDENTS, frames.table("incidents"))):
        tables.once(name, "seed", lambda rows=rows: rows.where(own))


def retail_daily_run(spark: SparkSession, data_dir: str, catalog: str = DEFAULT_CATALOG,
                     at: dt.datetime = DEFAULT_RUN_AT, run_user: str | None = None,
                     fail_on_critical: bool = True, state_dir: str | None = None) -> DataFrame:
    """Run the nightly pipeline for ``catalog`` on its tables in ``state_dir`` (by default a new folder
    under the shared one), which start from that catalog's past histories."""
    frames = RetailFrames(spark, data_dir, at)
    tables = Tables(spark, state_dir or work_dir(spark, "retail_daily_run"))
    seed_histories(tables, frames, catalog)
    return run_pipeline(tables, source_extract(frames.customers_raw), source_extract(frames.orders_raw), at,
                        catalog, run_user, fail_on_critical)


# --- cleansed orders kept current ------------------------------------------------------

# Cleansed and rejected orders in one table, so that an order moves between them in one change.
CLASSIFIED_ORDERS = "silver.orders_classified"
# Names of the extract days that each merge covered.
EXTRACT_LEDGER = "silver.order_extracts"
DEFAULT_EXTRACTS_PER_MERGE = 64


def merge_orders(tables: Tables, new: DataFrame, customers: DataFrame, at: dt.datetime, run: str) -> None:
    """Merge raw order rows into the stored cleansed and rejected orders.

    Only orders with a new row are decided anew, and only their ranges of ids are rewritten. A
    version older than the stored one never replaces it, whenever it comes.
    """
    def changed() -> DataFrame:
        rows = latest_order_versions(new)
        if tables.exists(CLASSIFIED_ORDERS):
            keys = rows.select(F.col("order_id").alias("_new"))
            stored = tables.read(CLASSIFIED_ORDERS).join(keys, F.col("order_id").eqNullSafe(F.col("_new")), "left_semi")
            rows = rows.unionByName(stored.select(*rows.columns))
        decided = cleanse.classify_orders(rows, customers)
        return decided.withColumn(cleanse.QUARANTINED_AT, F.when(F.col(cleanse.REASON).isNotNull(), ts_lit(at)))
    tables.upsert(tables.once("silver.changed_orders", run, changed), CLASSIFIED_ORDERS, "order_id", run)


def ensure_orders(tables: Tables, orders_raw: DataFrame, customers: DataFrame, at: dt.datetime) -> None:
    """Create the stored orders, without rows, if there are none."""
    if not tables.exists(CLASSIFIED_ORDERS):
        merge_orders(tables, orders_raw.limit(0), customers, at, "created")


def stored_orders(tables: Tables) -> DataFrame:
    """The cleansed orders among the stored ones."""
    return cleanse.kept(tables.read(CLASSIFIED_ORDERS)).drop(cleanse.QUARANTINED_AT)


def stored_quarantine(tables: Tables) -> DataFrame:
    """The rejected orders among the stored ones, with reason and time."""
    return tables.read(CLASSIFIED_ORDERS).where(F.col(cleanse.REASON).isNotNull())


def merge_order_extracts(tables: Tables, orders_raw: DataFrame, customers: DataFrame, at: dt.datetime,
                         extracts_per_merge: int = DEFAULT_EXTRACTS_PER_MERGE) -> DataFrame:
    """Merge raw order extracts (one per UTC day of ``_ingested_at``) in day order, each once.

    Several consecutive extracts may be merged at once: keeping the newest version per key gives
    the same result in any grouping. A merge that was stopped is repeated and changes nothing twice.
    """
    spark = tables.spark
    days = {r[0] for r in orders_raw.select(extract_day()).distinct().collect()}
    pending = sorted(days - {r[0] for r in tables.read(EXTRACT_LEDGER, "extract_day date").collect()})
    ensure_orders(tables, orders_raw, customers, at)
    for i in range(0, len(pending), extracts_per_merge):
        chunk = pending[i:i + extracts_per_merge]
        run = f"{chunk[0]}-{chunk[-1]}"
        merge_orders(tables, orders_raw.filter(extract_day().isin(chunk)), customers, at, run)
        tables.write_run(spark.createDataFrame([(d,) for d in chunk], "extract_day date"), EXTRACT_LEDGER, run)
    return stored_orders(tables)


def silver_orders_incremental(spark: SparkSession, data_dir: str, at: dt.datetime = DEFAULT_RUN_AT,
                              extracts_per_merge: int = DEFAULT_EXTRACTS_PER_MERGE, state_dir: str | None = None) -> DataFrame:
    """Cleansed orders kept current in ``state_dir`` by merging each day's raw extract that is not merged yet."""
    frames = RetailFrames(spark, data_dir, at)
    tables = Tables(spark, state_dir or work_dir(spark, "silver_orders_incremental"))
    return merge_order_extracts(tables, frames.orders_raw, frames.silver_customers, at, extracts_per_merge)
