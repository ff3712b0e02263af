"""Raw-layer ingestion, source snapshots and cleansing jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import cleanse, joins
from ledgerline.operators.ingest import DEFAULT_SOURCE_SYSTEM, ingest_raw
from ledgerline.plans.frames import RetailFrames
from ledgerline.session import DEFAULT_RUN_AT
from ledgerline.sources.files import source_extract


def bronze_customers_ingest(spark: SparkSession, data_dir: str, at: dt.datetime = DEFAULT_RUN_AT,
                            source_system: str = DEFAULT_SOURCE_SYSTEM) -> DataFrame:
    """Full extract of the source customers, stamped with extract time and source label."""
    return ingest_raw(source_extract(RetailFrames(spark, data_dir).customers_raw), at, source_system)


def bronze_orders_ingest(spark: SparkSession, data_dir: str, at: dt.datetime = DEFAULT_RUN_AT,
                         source_system: str = DEFAULT_SOURCE_SYSTEM) -> DataFrame:
    """Full extract of the source orders, stamped with extract time and source label."""
    return ingest_raw(source_extract(RetailFrames(spark, data_dir).orders_raw), at, source_system)


def latest_customer_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest extracted version of every customer key (NULL keys form one group)."""
    return RetailFrames(spark, data_dir).latest_customers


def latest_order_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest extracted version of every order key (NULL keys form one group)."""
    return RetailFrames(spark, data_dir).latest_orders


def standardized_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw customer row in standard form."""
    return cleanse.standardize_customers(RetailFrames(spark, data_dir).customers_raw)


def email_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw e-mail value and whether it is well formed."""
    return cleanse.email_validity(RetailFrames(spark, data_dir).customers_raw)


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return RetailFrames(spark, data_dir).silver_customers


def customers_quarantine(spark: SparkSession, data_dir: str, at: dt.datetime = DEFAULT_RUN_AT) -> DataFrame:
    return RetailFrames(spark, data_dir, at).customers_quarantine


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return RetailFrames(spark, data_dir).silver_orders


def orders_quarantine(spark: SparkSession, data_dir: str, at: dt.datetime = DEFAULT_RUN_AT) -> DataFrame:
    return RetailFrames(spark, data_dir, at).orders_quarantine


def order_reference_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every newest order version flagged by whether its customer is a cleansed customer."""
    f = RetailFrames(spark, data_dir)
    return (joins.flag_reference(f.latest_orders.select("order_id", "customer_id"), f.silver_customers,
                                 "customer_id", "has_customer"))


def orders_with_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleansed orders with their cleansed customer's name and city."""
    f = RetailFrames(spark, data_dir)
    return joins.orders_with_customers(f.silver_orders, f.silver_customers)


def orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw order rows whose customer is absent from every raw customer version."""
    f = RetailFrames(spark, data_dir)
    return joins.orphan_rows(f.orders_raw, f.customers_raw, "customer_id")


def customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    f = RetailFrames(spark, data_dir)
    return joins.customer_orders(f.source_customers, f.source_orders)


def customer_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source customers owning each e-mail sent in customer write requests."""
    from ledgerline.operators.api import customer_write_emails
    f = RetailFrames(spark, data_dir)
    keys = customer_write_emails(f.table("api_requests"))
    return (keys.join(f.source_customers.select("email", "customer_id", "name"), "email", "inner")
                .select("email", "customer_id", "name"))


