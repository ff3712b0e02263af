"""Quality, audit, health and incident jobs over the stored histories of many catalogs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import monitoring as mon
from ledgerline.operators import quality as q
from ledgerline.plans.frames import RetailFrames
from ledgerline.plans.runs import QUALITY_REPORT
from ledgerline.session import DEFAULT_RUN_AT, work_dir
from ledgerline.sources.tables import Tables


def _saved(report: DataFrame, state_dir: str | None) -> DataFrame:
    """The quality report, written in place of the last one."""
    spark = report.sparkSession
    return Tables(spark, state_dir or work_dir(spark, "quality")).replace(report, QUALITY_REPORT)


def data_quality_report(spark: SparkSession, data_dir: str, at: dt.datetime = DEFAULT_RUN_AT,
                        fail_on_critical: bool = True, state_dir: str | None = None) -> DataFrame:
    """The four critical checks on the cleansed tables. The report is saved, then the gate is applied."""
    f = RetailFrames(spark, data_dir, at, stored=True)
    report = _saved(q.data_quality_report(f.silver_customers, f.silver_orders, at), state_dir)
    q.quality_gate(report, fail_on_critical)
    return report


def raw_quality_checks(spark: SparkSession, data_dir: str, at: dt.datetime = DEFAULT_RUN_AT,
                       state_dir: str | None = None) -> DataFrame:
    """The four critical checks on the raw extracts, every row counted."""
    f = RetailFrames(spark, data_dir, at)
    return _saved(q.data_quality_report(f.customers_raw, f.orders_raw, at), state_dir)


def quality_gate(spark: SparkSession, data_dir: str, at: dt.datetime = DEFAULT_RUN_AT,
                 fail_on_critical: bool = True, state_dir: str | None = None) -> DataFrame:
    """Failed critical checks of the cleansed tables; raises when any failed, after the report is saved."""
    report = data_quality_report(spark, data_dir, at, fail_on_critical=False, state_dir=state_dir)
    return q.quality_gate(report, fail_on_critical)


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    f = RetailFrames(spark, data_dir, stored=True)
    return q.constraint_violations(f.latest_customers, f.latest_orders)


def dq_pass_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.dq_pass_ratio(RetailFrames(spark, data_dir).table("quality_report"))


def quality_board(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.quality_board(RetailFrames(spark, data_dir).table("quality_report"))


def quality_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.quality_status_counts(RetailFrames(spark, data_dir).table("quality_report"))


def audit_row_counts(spark: SparkSession, data_dir: str, at: dt.datetime = DEFAULT_RUN_AT,
                     run_user: str | None = None) -> DataFrame:
    """Row counts of the nine layer tables a run builds from the raw extracts."""
    from ledgerline.plans.cleansing import bronze_customers_ingest, bronze_orders_ingest
    f = RetailFrames(spark, data_dir, at, stored=True)
    tables = list(zip(mon.AUDITED_TABLES, [
        bronze_customers_ingest(spark, data_dir, at), bronze_orders_ingest(spark, data_dir, at),
        f.silver_customers, f.customers_quarantine, f.silver_orders, f.orders_quarantine,
        f.customer_sales, f.city_revenue, f.daily_revenue]))
    return mon.audit_row_counts(tables, run_user, at)


def latest_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.latest_row_counts(RetailFrames(spark, data_dir).table("row_count_audit"))


def row_count_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return mon.row_count_stats(RetailFrames(spark, data_dir).table("row_count_audit"))


def row_count_anomalies(spark: SparkSession, data_dir: str, threshold: float = 2.0) -> DataFrame:
    return mon.row_count_anomalies(RetailFrames(spark, data_dir).table("row_count_audit"), threshold)


def dq_pass_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    f = RetailFrames(spark, data_dir)
    return mon.dq_pass_rate(f.table("quality_report"), f.table("row_count_audit"))


def health_prediction(spark: SparkSession, data_dir: str, at: dt.datetime = DEFAULT_RUN_AT) -> DataFrame:
    f = RetailFrames(spark, data_dir)
    return mon.health_prediction(f.table("row_count_audit"), f.table("quality_report"), at)


def latest_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    f = RetailFrames(spark, data_dir)
    return mon.latest_prediction(f.table("health_predictions"), f.table("quality_report"))


def incident_log(spark: SparkSession, data_dir: str, at: dt.datetime = DEFAULT_RUN_AT) -> DataFrame:
    f = RetailFrames(spark, data_dir)
    return mon.incident_log(f.table("quality_report"), f.table("health_predictions"), f.table("incidents"), at)


def open_incidents(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return mon.open_incidents(RetailFrames(spark, data_dir).table("incidents"), n)
