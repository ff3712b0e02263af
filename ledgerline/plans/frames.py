"""The derived tables every job starts from, planned once per job and shared."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import cleanse, marts
from ledgerline.operators.dedupe import latest_customer_versions, latest_order_versions, source_rows
from ledgerline.session import DEFAULT_RUN_AT, materialize
from ledgerline.sources.files import load_table


class RetailFrames:
    """Lazy raw, cleansed and mart frames over one input folder and run time.

    With ``stored``, newest versions and their classification are written once, for jobs that read them
    several times.
    """

    def __init__(self, spark: SparkSession, data_dir: str, at: dt.datetime = DEFAULT_RUN_AT, stored: bool = False):
        self.spark = spark
        self.data_dir = data_dir
        self.at = at
        self._shared = materialize if stored else lambda rows: rows

    def table(self, name: str) -> DataFrame:
        return load_table(self.spark, self.data_dir, name)

    @cached_property
    def customers_raw(self) -> DataFrame:
        return self.table("customers_raw")

    @cached_property
    def orders_raw(self) -> DataFrame:
        return self.table("orders_raw")

    @cached_property
    def latest_customers(self) -> DataFrame:
        return self._shared(latest_customer_versions(self.customers_raw))

    @cached_property
    def latest_orders(self) -> DataFrame:
        return self._shared(latest_order_versions(self.orders_raw))

    @cached_property
    def source_customers(self) -> DataFrame:
        return source_rows(self.latest_customers, "customer_id")

    @cached_property
    def source_orders(self) -> DataFrame:
        return source_rows(self.latest_orders, "order_id")

    @cached_property
    def customers_classified(self) -> DataFrame:
        return self._shared(cleanse.classify_customers(self.customers_raw))

    @cached_property
    def silver_customers(self) -> DataFrame:
        return cleanse.silver_customers(self.customers_raw, self.customers_classified)

    @cached_property
    def customers_quarantine(self) -> DataFrame:
        return cleanse.quarantine_customers(self.customers_raw, self.at, self.customers_classified)

    @cached_property
    def orders_classified(self) -> DataFrame:
        return self._shared(cleanse.classify_orders(self.orders_raw, self.silver_customers))

    @cached_property
    def silver_orders(self) -> DataFrame:
        return cleanse.silver_orders(self.orders_raw, self.silver_customers, self.orders_classified)

    @cached_property
    def orders_quarantine(self) -> DataFrame:
        return cleanse.quarantine_orders(self.orders_raw, self.silver_customers, self.at, self.orders_classified)

    @cached_property
    def customer_sales(self) -> DataFrame:
        return marts.customer_sales(self.silver_orders, self.silver_customers, self.at)

    @cached_property
    def city_revenue(self) -> DataFrame:
        return marts.city_revenue(self.silver_orders, self.silver_customers, self.at)

    @cached_property
    def daily_revenue(self) -> DataFrame:
        return marts.daily_revenue(self.silver_orders, self.at)
