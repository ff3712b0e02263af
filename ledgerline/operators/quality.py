"""Data quality checks, the quality report, the gate and source constraint counts.

Each check is a one-row aggregate (partial aggregation on every partition);
the report is their union, so checks over one table share a scan plan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.timefmt import iso_utc
from ledgerline.operators.joins import orphan_rows
from ledgerline.session import ts_lit

CRITICAL = "critical"
REPORT_COLUMNS = ("check_name", "entity", "failed_records", "status", "severity", "run_ts")


class QualityGateError(RuntimeError):
    """Raised when a critical check failed; the message names every failed check."""

    def __init__(self, failed: Sequence[tuple[str, str, int]]):
        self.failed = list(failed)
        names = ", ".join(f"{name} ({entity}: {n} records)" for name, entity, n in self.failed)
        super().__init__(f"critical data quality checks failed: {names}")


def _count_if(cond: Column) -> Column:
    return F.coalesce(F.count_if(cond), F.lit(0)).cast("long").alias("failed_records")


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    return df.agg(_count_if(F.col(column).isNull()))


def check_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Number of key values (NULL is one value) held by more than one row."""
    return df.groupBy(*keys).count().agg(_count_if(F.col("count") > 1))


def check_positive(df: DataFrame, column: str) -> DataFrame:
    """Rows with a value <= 0; NULL passes."""
    return df.agg(_count_if(F.col(column) <= 0))


def check_reference(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Rows whose key is NULL or absent from the parent."""
    return orphan_rows(child.select(key), parent, key).agg(F.count(F.lit(1)).cast("long").alias("failed_records"))


def quality_report(checks: Sequence[tuple[str, str, DataFrame]], at: dt.datetime,
                   severity: str = CRITICAL) -> DataFrame:
    """One row per (check_name, entity, one-row count frame); PASS only when the count is 0."""
    parts = [frame.select(F.lit(name).alias("check_name"), F.lit(entity).alias("entity"), "failed_records")
             for name, entity, frame in checks]
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.select(
        "check_name", "entity", "failed_records",
        F.when(F.col("failed_records") == 0, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"),
        F.lit(severity).alias("severity"), ts_lit(at).alias("run_ts"))


def standard_checks(customers: DataFrame, orders: DataFrame) -> list[tuple[str, str, DataFrame]]:
    """The four critical checks of the nightly run."""
    return [
        ("email_not_null", "customers", check_not_null(customers, "email")),
        ("customer_id_unique", "customers", check_unique(customers, ["customer_id"])),
        ("amount_positive", "orders", check_positive(orders, "amount")),
        ("order_customer_exists", "orders", check_reference(orders, customers, "customer_id")),
    ]


def data_quality_report(customers: DataFrame, orders: DataFrame, at: dt.datetime) -> DataFrame:
    return quality_report(standard_checks(customers, orders), at)


def failed_critical(report: DataFrame) -> DataFrame:
    return (report.filter((F.col("status") == "FAIL") & (F.col("severity") == CRITICAL))
                  .select("check_name", "entity", "failed_records"))


def quality_gate(report: DataFrame, fail_on_critical: bool = True) -> DataFrame:
    """The failed critical checks. With ``fail_on_critical`` a non-empty result raises
    :class:`QualityGateError`; only the failed rows (bounded by the number of
    checks) reach the driver. Save the report before calling this."""
    failed = failed_critical(report)
    if fail_on_critical:
        rows = failed.orderBy("check_name").collect()
        if rows:
            raise QualityGateError([(r.check_name, r.entity, r.failed_records) for r in rows])
    return failed


# Source schema constraints: (table, constraint, kind, column, limit).
CUSTOMER_CONSTRAINTS = (
    ("customer_id_not_null", "not_null", "customer_id", None),
    ("name_not_null", "not_null", "name", None),
    ("name_max_200", "max_length", "name", 200),
    ("email_max_255", "max_length", "email", 255),
    ("phone_max_30", "max_length", "phone", 30),
    ("city_max_120", "max_length", "city", 120),
)
ORDER_CONSTRAINTS = (
    ("order_id_not_null", "not_null", "order_id", None),
    ("customer_id_not_null", "not_null", "customer_id", None),
    ("product_name_not_null", "not_null", "product_name", None),
    ("quantity_not_null", "not_null", "quantity", None),
    ("amount_not_null", "not_null", "amount", None),
    ("order_date_not_null", "not_null", "order_date", None),
    ("product_name_max_200", "max_length", "product_name", 200),
    ("quantity_positive", "positive", "quantity", None),
    ("amount_positive", "positive", "amount", None),
)


def _violation(kind: str, column: str, limit: int | None) -> Column:
    c = F.col(column)
    if kind == "not_null":
        return c.isNull()
    if kind == "max_length":
        return F.length(c) > limit
    return c <= 0


def _table_violations(df: DataFrame, table: str, constraints) -> DataFrame:
    """All row-level constraints of one table in a single aggregate, then unpivoted."""
    agg = df.agg(*[F.coalesce(F.count_if(_violation(kind, col, limit)), F.lit(0)).cast("long").alias(name)
                   for name, kind, col, limit in constraints])
    names = [name for name, *_ in constraints]
    return agg.select(F.lit(table).alias("table"),
                      F.explode(F.array(*[F.struct(F.lit(n).alias("constraint"), F.col(n).alias("violations"))
                                          for n in names])).alias("v")
                      ).select("table", "v.constraint", "v.violations")


def constraint_violations(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Violations of every source constraint: NOT NULL, lengths, positive values,
    unique e-mail and the order -> customer foreign key."""
    dup_emails = (customers.filter(F.col("email").isNotNull()).groupBy("email").count()
                  .agg(F.coalesce(F.sum(F.when(F.col("count") > 1, F.col("count"))), F.lit(0)).cast("long")
                       .alias("violations"))
                  .select(F.lit("customers").alias("table"), F.lit("email_unique").alias("constraint"), "violations"))
    missing = (orphan_rows(orders.filter(F.col("customer_id").isNotNull()).select("customer_id"),
                           customers, "customer_id")
               .agg(F.count(F.lit(1)).cast("long").alias("violations"))
               .select(F.lit("orders").alias("table"), F.lit("customer_exists").alias("constraint"), "violations"))
    return (_table_violations(customers, "customers", CUSTOMER_CONSTRAINTS)
            .unionByName(dup_emails)
            .unionByName(_table_violations(orders, "orders", ORDER_CONSTRAINTS))
            .unionByName(missing))


# --- report history (many catalogs, many runs) -------------------------------------

def with_run_time(report: DataFrame) -> DataFrame:
    """History rows keep ``run_ts`` as ISO text; read it as a UTC instant."""
    if dict(report.dtypes)["run_ts"] == "string":
        return report.withColumn("run_ts", iso_utc("run_ts"))
    return report


def latest_reports(report: DataFrame, by: str = "catalog") -> DataFrame:
    """Rows of each catalog's newest report (greatest ``run_ts``), repeats kept."""
    r = with_run_time(report)
    newest = r.groupBy(by).agg(F.max("run_ts").alias("_newest"))
    return (r.join(newest, by, "inner").filter(F.col("run_ts") == F.col("_newest")).drop("_newest"))


def report_summary(report: DataFrame, by: str = "catalog") -> DataFrame:
    """Per catalog, counts over its newest report: checks, passes, failures."""
    r = with_run_time(report)
    per_run = r.groupBy(by, "run_ts").agg(
        F.count(F.lit(1)).alias("checks"),
        F.count_if(F.col("status") == "PASS").alias("passed"),
        F.count_if(F.col("status") == "FAIL").alias("failed"))
    newest = per_run.groupBy(by).agg(F.max_by(F.struct("checks", "passed", "failed"), "run_ts").alias("s"))
    return newest.select(by, "s.checks", "s.passed", "s.failed")


def dq_pass_ratio(report: DataFrame, by: str = "catalog") -> DataFrame:
    s = report_summary(report, by)
    return s.select(by, F.col("checks").cast("long"),
                    F.try_divide(F.col("passed").cast("double"), F.col("checks")).alias("pass_ratio"))


def quality_status_counts(report: DataFrame, by: str = "catalog") -> DataFrame:
    return latest_reports(report, by).groupBy(by, "status").agg(F.count(F.lit(1)).cast("long").alias("checks"))


def quality_board(report: DataFrame, by: str = "catalog") -> DataFrame:
    """Each catalog's newest report, passes first, then check name, then most failures."""
    from pyspark.sql import Window
    rows = latest_reports(report, by)
    w = Window.partitionBy(by).orderBy(F.col("status").desc_nulls_last(), F.col("check_name").asc_nulls_first(),
                                       F.col("failed_records").desc_nulls_last(), F.col("entity").asc_nulls_first(),
                                       F.col("severity").asc_nulls_first())
    return rows.withColumn("rank", F.row_number().over(w)).select(
        by, "rank", "check_name", "entity", "status", "failed_records", "severity", "run_ts")
