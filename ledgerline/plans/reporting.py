"""Gold marts, dashboard reports and reporting-tool measures."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import marts, reports
from ledgerline.operators.dedupe import latest_customer_versions, latest_order_versions
from ledgerline.operators.governance import CUSTOMER_POLICY, governed_view
from ledgerline.plans.frames import RetailFrames
from ledgerline.session import DEFAULT_RUN_AT


def gold_customer_sales(spark: SparkSession, data_dir: str, at: dt.datetime = DEFAULT_RUN_AT) -> DataFrame:
    return RetailFrames(spark, data_dir, at).customer_sales


def gold_city_revenue(spark: SparkSession, data_dir: str, at: dt.datetime = DEFAULT_RUN_AT) -> DataFrame:
    return RetailFrames(spark, data_dir, at).city_revenue


def gold_daily_revenue(spark: SparkSession, data_dir: str, at: dt.datetime = DEFAULT_RUN_AT) -> DataFrame:
    return RetailFrames(spark, data_dir, at).daily_revenue


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers won in each month who buy again later, and the revenue they bring."""
    return marts.customer_retention(RetailFrames(spark, data_dir).silver_orders)


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.revenue_trend(RetailFrames(spark, data_dir).daily_revenue)


def top_customers(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return reports.top_customers(RetailFrames(spark, data_dir).customer_sales, n)


def city_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.city_ranking(RetailFrames(spark, data_dir).city_revenue)


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    f = RetailFrames(spark, data_dir)
    return reports.kpi_summary(f.daily_revenue, f.silver_customers)


def analyst_kpi_summary(spark: SparkSession, data_dir: str, groups: tuple[str, ...] = ("analysts",)) -> DataFrame:
    """Headline figures for a reader: the daily mart carries no row filter, the
    customer count does."""
    f = RetailFrames(spark, data_dir)
    return reports.kpi_summary(f.daily_revenue, governed_view(f.silver_customers, groups))


def bi_sales_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    f = RetailFrames(spark, data_dir)
    return reports.bi_sales_measures(f.daily_revenue, f.customer_sales)


def approx_buying_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_buying_customers(RetailFrames(spark, data_dir).silver_orders)


def quarantine_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    f = RetailFrames(spark, data_dir)
    return reports.quarantine_counts({"customers_quarantine": f.customers_quarantine,
                                      "orders_quarantine": f.orders_quarantine})


def failed_records_total(spark: SparkSession, data_dir: str) -> DataFrame:
    f = RetailFrames(spark, data_dir)
    return reports.failed_records_total(f.customers_quarantine, f.orders_quarantine)


def source_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    f = RetailFrames(spark, data_dir)
    return reports.source_totals(f.source_customers, f.source_orders)


def source_city_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    f = RetailFrames(spark, data_dir)
    return reports.source_city_revenue(f.source_customers, f.source_orders)


def source_top_customers(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    f = RetailFrames(spark, data_dir)
    return reports.source_top_customers(f.source_customers, f.source_orders, n)


def dashboard_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    f = RetailFrames(spark, data_dir, stored=True)
    return reports.dashboard_metrics(f.source_customers, f.source_orders)


def _page(raw: DataFrame, key: str, newest: Callable[[DataFrame], DataFrame], skip: int, limit: int) -> DataFrame:
    """The newest versions of one page of ids. Only versions of these are compared."""
    order = [F.col(key).asc()]
    ids = reports.page(raw.select(key).where(F.col(key).isNotNull()).distinct(), order, skip, limit)
    return reports.page(newest(raw.join(F.broadcast(ids), key, "left_semi")), order, 0, limit)


def customer_page(spark: SparkSession, data_dir: str, skip: int = 0, limit: int = 100) -> DataFrame:
    raw = RetailFrames(spark, data_dir).customers_raw
    return _page(raw, "customer_id", latest_customer_versions, skip, limit).select(
        "customer_id", "name", "email", "phone", "city", "created_at")


def order_page(spark: SparkSession, data_dir: str, skip: int = 100, limit: int = 100) -> DataFrame:
    raw = RetailFrames(spark, data_dir).orders_raw
    return _page(raw, "order_id", latest_order_versions, skip, limit).select(
        "order_id", "customer_id", "product_name", "quantity", "amount", "order_date", "created_at")


def recent_activity(spark: SparkSession, data_dir: str, limit: int = 200) -> DataFrame:
    return reports.recent_activity(RetailFrames(spark, data_dir).table("activity_log"), limit)


def governed_customers(spark: SparkSession, data_dir: str, groups: tuple[str, ...] = ("analysts",)) -> DataFrame:
    """Cleansed customers as a reader in ``groups`` may see them."""
    return governed_view(RetailFrames(spark, data_dir).silver_customers, groups)


def governed_customer_sales(spark: SparkSession, data_dir: str, groups: tuple[str, ...] = ("analysts",)) -> DataFrame:
    """The customer sales mart as a reader in ``groups`` may see it: with the customers' city row filter."""
    return governed_view(gold_customer_sales(spark, data_dir), groups, {"row_filter": CUSTOMER_POLICY["row_filter"]})


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why the API dashboard, which reads the source, and the revenue marts differ, per order date."""
    return reports.revenue_reconciliation(RetailFrames(spark, data_dir).orders_classified)
