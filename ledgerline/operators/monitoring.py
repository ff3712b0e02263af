"""Row-count audit, anomaly detection, health scoring and incidents.

Everything is a column expression grouped by ``catalog`` (one store per
catalog), so one job scores every pipeline's history at once. Histories are
aggregated before they are joined: the joins see one row per catalog/table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.timefmt import iso_utc
from ledgerline.operators.ordering import number_rows
from ledgerline.operators.quality import latest_reports, report_summary
from ledgerline.session import ts_lit

# The nine layer tables a run audits, in audit order.
AUDITED_TABLES = (
    "bronze.customers_raw", "bronze.orders_raw",
    "silver.customers", "silver.customers_quarantine", "silver.orders", "silver.orders_quarantine",
    "gold.customer_sales", "gold.city_revenue", "gold.daily_revenue",
)
MISSING_TABLE_COUNT = -1
UNKNOWN_USER = "unknown"

# Health score: weights per anomaly and per failed check, cap, and level thresholds.
ANOMALY_WEIGHT = 30
FAILURE_WEIGHT = 20
SCORE_CAP = 100
HIGH_FROM = 70
MEDIUM_FROM = 40

# Recommendation and incident texts.
LOW_RECOMMENDATION = "Pipeline health is normal. No action required."
HIGH_PREFIX = "Immediate attention required. "
MEDIUM_PREFIX = "Monitor closely. "
HIGH_RISK_DETAIL = ("Risk level: HIGH. Anomalies or DQ degradation detected. "
                    "Review gold.pipeline_health_predictions for details.")
MEDIUM_RISK_DETAIL = "Risk level: MEDIUM. Monitor closely."

INCIDENT_COLUMNS = ("catalog", "incident_id", "detected_at", "severity", "source", "title", "detail",
                    "status", "risk_score", "dq_fail_count")


def audit_row_counts(tables: Sequence[tuple[str, DataFrame | None]], run_user: str | None,
                     at: dt.datetime) -> DataFrame:
    """One row per table: its row count, or -1 when the table does not exist (``None``)."""
    parts = []
    spark = next(df for _, df in tables if df is not None).sparkSession
    user = run_user if run_user is not None else UNKNOWN_USER
    for name, df in tables:
        if df is None:
            part = spark.range(1).select(F.lit(MISSING_TABLE_COUNT).cast("long").alias("row_count"))
        else:
            part = df.agg(F.count(F.lit(1)).cast("long").alias("row_count"))
        parts.append(part.select(ts_lit(at).alias("audit_ts"), F.lit(user).alias("run_user"),
                                 F.lit(name).alias("table_name"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def with_audit_time(audit: DataFrame) -> DataFrame:
    if dict(audit.dtypes)["audit_ts"] == "string":
        return audit.withColumn("audit_ts", iso_utc("audit_ts"))
    return audit


def latest_row_counts(audit: DataFrame, by: Sequence[str] = ("catalog",)) -> DataFrame:
    """Newest audit row per table: greatest time, then greatest count, then least user."""
    keys = list(by) + ["table_name"]
    w = Window.partitionBy(*keys).orderBy(F.col("audit_ts").desc_nulls_last(), F.col("row_count").desc_nulls_last(),
                                          F.col("run_user").asc_nulls_first())
    return (with_audit_time(audit).withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
            .select(*keys, "audit_ts", "run_user", "row_count"))


def row_count_stats(audit: DataFrame, by: Sequence[str] = ("catalog",)) -> DataFrame:
    """Mean, sample standard deviation and number of audited counts per table."""
    keys = list(by) + ["table_name"]
    return audit.groupBy(*keys).agg(
        F.avg("row_count").cast("double").alias("mean_count"),
        F.stddev_samp("row_count").cast("double").alias("std_count"),
        F.count(F.lit(1)).cast("long").alias("run_count"))


def row_count_anomalies(audit: DataFrame, threshold: float = 2.0, by: Sequence[str] = ("catalog",)) -> DataFrame:
    """z = |newest - mean| / std (0 when std is 0 or NULL); an anomaly when z > threshold."""
    keys = list(by) + ["table_name"]
    latest = latest_row_counts(audit, by).select(*keys, "row_count")
    stats = row_count_stats(audit, by).select(*keys, "mean_count", "std_count")
    z = F.when(F.col("std_count") > 0,
               F.abs(F.col("row_count") - F.col("mean_count")) / F.col("std_count")).otherwise(F.lit(0.0))
    return (latest.join(stats, keys, "inner")
                  .withColumn("z_score", z.cast("double"))
                  .withColumn("is_anomaly", F.col("z_score") > F.lit(threshold))
                  .select(*keys, "row_count", "mean_count", "std_count", "z_score", "is_anomaly"))


def _catalogs(*frames: DataFrame, by: str = "catalog") -> DataFrame:
    out = frames[0].select(by)
    for f in frames[1:]:
        out = out.unionByName(f.select(by))
    return out.distinct()


def dq_pass_rate(report: DataFrame, audit: DataFrame, by: str = "catalog") -> DataFrame:
    """Percent of PASS checks and number of FAIL checks in each catalog's newest report;
    100 and 0 without a report. A true 0 percent stays 0."""
    summary = report_summary(report, by)
    rate = F.try_divide(F.col("passed") * F.lit(100.0), F.col("checks"))
    return (_catalogs(report, audit, by=by).join(summary, by, "left")
            .select(by, F.coalesce(rate, F.lit(100.0)).cast("double").alias("dq_pass_rate"),
                    F.coalesce(F.col("failed"), F.lit(0)).cast("int").alias("dq_fail_count")))


def risk_score(anomalies: Column, failures: Column) -> Column:
    return F.least(anomalies * ANOMALY_WEIGHT + failures * FAILURE_WEIGHT, F.lit(SCORE_CAP)).cast("double")


def risk_level(score: Column) -> Column:
    return (F.when(score >= HIGH_FROM, F.lit("HIGH"))
             .when(score >= MEDIUM_FROM, F.lit("MEDIUM")).otherwise(F.lit("LOW")))


def _anomaly_items(anomalies: DataFrame, by: str) -> DataFrame:
    """Per catalog: number of anomalies and their ``table: count=n z=z`` items by table name."""
    flagged = anomalies.filter("is_anomaly").withColumn(
        "_item", F.format_string("%s: count=%d z=%.2f", F.col("table_name"), F.col("row_count"),
                                 F.round(F.col("z_score"), 2)))
    return flagged.groupBy(by).agg(
        F.count(F.lit(1)).cast("int").alias("anomaly_count"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("table_name", "_item"))),
                                 lambda x: x["_item"]), "; ").alias("_items"))


def health_prediction(audit: DataFrame, report: DataFrame, at: dt.datetime, threshold: float = 2.0,
                      by: str = "catalog") -> DataFrame:
    """Risk score, level and recommendation per catalog from anomalies and failed checks."""
    scored = health_scores(dq_pass_rate(report, audit, by), row_count_anomalies(audit, threshold, [by]), by)
    return scored.select(by, ts_lit(at).alias("predicted_at"), *[c for c in scored.columns if c != by])


def health_scores(rates: DataFrame, anomalies: DataFrame, by: str) -> DataFrame:
    """The same for each row of ``rates`` (``dq_pass_rate, dq_fail_count``), given the counts of its tables."""
    items = _anomaly_items(anomalies, by)
    scored = (rates.join(items, by, "left")
              .withColumn("anomaly_count", F.coalesce(F.col("anomaly_count"), F.lit(0)).cast("int"))
              .withColumn("risk_score", risk_score(F.col("anomaly_count"), F.col("dq_fail_count")))
              .withColumn("risk_level", risk_level(F.col("risk_score"))))
    a, f = F.col("anomaly_count"), F.col("dq_fail_count")
    body = F.concat(
        F.when(F.col("risk_level") == "HIGH", F.lit(HIGH_PREFIX)).otherwise(F.lit(MEDIUM_PREFIX)),
        F.when(a > 0, F.concat(F.lit("Anomalies: "), F.col("_items"), F.lit(". "))).otherwise(F.lit("")),
        F.when(f > 0, F.format_string("%d DQ check(s) failing.", f)).otherwise(F.lit("")))
    recommendation = F.when(F.col("risk_level") == "LOW", F.lit(LOW_RECOMMENDATION)).otherwise(body)
    return scored.select(by, "risk_score", "risk_level", "dq_pass_rate",
                         "anomaly_count", "dq_fail_count", recommendation.alias("recommendation"))


def latest_prediction(predictions: DataFrame, report: DataFrame, by: str = "catalog") -> DataFrame:
    """Newest stored risk level and integer score per catalog; LOW and 0 without one."""
    newest = predictions.groupBy(by).agg(
        F.max_by(F.struct("risk_level", "risk_score"), F.struct("predicted_at", "risk_score")).alias("p"))
    return (_catalogs(predictions, report, by=by).join(newest, by, "left")
            .select(by, F.coalesce(F.col("p.risk_level"), F.lit("LOW")).alias("risk_level"),
                    F.coalesce(F.col("p.risk_score").cast("int"), F.lit(0)).alias("risk_score")))


def _next_id(existing: DataFrame, id_col: str) -> int:
    """First free id after the greatest existing one (1 when empty): one scalar to the driver."""
    top = existing.agg(F.max(id_col)).first()[0]
    return int(top or 0) + 1


def incident_candidates(report: DataFrame, predictions: DataFrame, at: dt.datetime,
                        by: str = "catalog") -> DataFrame:
    """Quality incidents for failed checks and risk incidents for elevated stored risk,
    without ids. ``_kind`` orders quality before risk within a catalog."""
    fails = (latest_reports(report, by).filter(F.col("status") == "FAIL")
             .withColumn("_item", F.format_string("%s failed (%d records)", F.col("check_name"),
                                                  F.col("failed_records")))
             .groupBy(by).agg(F.count(F.lit(1)).cast("int").alias("f"),
                              F.array_join(F.transform(F.array_sort(F.collect_list(
                                  F.struct("check_name", "failed_records", "_item"))), lambda x: x["_item"]),
                                  "; ").alias("detail")))
    risk = latest_prediction(predictions, report, by)
    both = risk.join(fails, by, "left").withColumn("f", F.coalesce(F.col("f"), F.lit(0)))
    quality = both.filter(F.col("f") > 0).select(
        by, F.lit(0).alias("_kind"),
        F.when(F.col("f") >= 2, F.lit("CRITICAL")).otherwise(F.lit("HIGH")).alias("severity"),
        F.lit("DataQuality").alias("source"),
        F.format_string("%d data quality check(s) failed", F.col("f")).alias("title"),
        "detail", F.col("risk_score"), F.col("f").alias("dq_fail_count"))
    elevated = both.filter(F.col("risk_level").isin("HIGH", "MEDIUM")).select(
        by, F.lit(1).alias("_kind"), F.col("risk_level").alias("severity"),
        F.lit("PredictiveMaintenance").alias("source"),
        F.when(F.col("risk_level") == "HIGH", F.format_string("Pipeline health risk score is %d/100", "risk_score"))
         .otherwise(F.format_string("Pipeline health risk score elevated: %d/100", "risk_score")).alias("title"),
        F.when(F.col("risk_level") == "HIGH", F.lit(HIGH_RISK_DETAIL)).otherwise(F.lit(MEDIUM_RISK_DETAIL))
         .alias("detail"),
        F.col("risk_score"), F.col("f").alias("dq_fail_count"))
    return (quality.unionByName(elevated)
            .withColumn("detected_at", ts_lit(at)).withColumn("status", F.lit("OPEN")))


def incident_log(report: DataFrame, predictions: DataFrame, incidents: DataFrame, at: dt.datetime,
                 by: str = "catalog") -> DataFrame:
    """New incidents with ids continuing after the greatest existing id, ordered by
    catalog, quality first."""
    new = incident_candidates(report, predictions, at, by)
    numbered = number_rows(new, [F.col(by).asc_nulls_first(), F.col("_kind").asc()], "incident_id",
                           start=_next_id(incidents, "incident_id"))
    return numbered.select(by, "incident_id", "detected_at", "severity", "source", "title", "detail",
                           "status", F.col("risk_score").cast("int"), F.col("dq_fail_count").cast("int"))


def open_incidents(incidents: DataFrame, n: int = 10, by: str = "catalog") -> DataFrame:
    """The ``n`` newest OPEN incidents of each catalog."""
    w = Window.partitionBy(by).orderBy(F.col("detected_at").desc_nulls_last(), F.col("incident_id").desc())
    return (incidents.filter(F.col("status") == "OPEN").withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= n)
            .select(by, "rank", "incident_id", "detected_at", "severity", "source", "title", "status"))
