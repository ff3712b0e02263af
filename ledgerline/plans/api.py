"""API request batch jobs over the request table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import api
from ledgerline.operators.api_sequence import apply_in_order
from ledgerline.plans.frames import RetailFrames
from ledgerline.session import DEFAULT_RUN_AT, materialize, work_dir
from ledgerline.sources.files import source_extract
from ledgerline.sources.tables import Tables


# The tables that API requests read and change, and what each run of requests decided.
CUSTOMERS, ORDERS, USERS, ACTIVITY = "source.customers", "source.orders", "source.users", "source.activity_log"
OUTCOMES, CHANGED_CUSTOMERS, NEW_ORDERS = "api.outcomes", "api.changed_customers", "api.new_orders"


def load_source_tables(tables: Tables, frames: RetailFrames, names: Sequence[str] = (CUSTOMERS, ORDERS, USERS, ACTIVITY)) -> None:
    """Fill those of the source tables that are missing from a folder of extracts."""
    if CUSTOMERS in names:
        tables.upsert(source_extract(frames.source_customers), CUSTOMERS, "customer_id", "load")
    if ORDERS in names:
        tables.upsert(source_extract(frames.source_orders), ORDERS, "order_id", "load")
    if USERS in names and not tables.exists(USERS):
        tables.replace(frames.table("app_users"), USERS)
    if ACTIVITY in names:
        tables.once(ACTIVITY, "load", lambda: frames.table("activity_log"))


def apply_requests(tables: Tables, requests: DataFrame, at: dt.datetime, run: str) -> DataFrame:
    """Apply requests to the stored tables one after the other; returns their outcomes.

    All decisions are stored before a table changes. So a run that was stopped can be repeated,
    and one that had ended changes nothing.
    """
    decided = (OUTCOMES, CHANGED_CUSTOMERS, NEW_ORDERS, ACTIVITY)
    if not all(tables.has_run(name, run) for name in decided):
        log = tables.other_runs(ACTIVITY, run, "id bigint")
        applied = apply_in_order(requests, tables.read(USERS), tables.read(CUSTOMERS),
                                 api.first_free_id(tables.read(ORDERS), "order_id"), api.first_free_id(log, "id"), at)
        for name, rows in zip(decided, applied):
            tables.write_run(rows, name, run)
    tables.upsert(tables.run_rows(CHANGED_CUSTOMERS, run), CUSTOMERS, "customer_id", run)
    tables.upsert(tables.run_rows(NEW_ORDERS, run), ORDERS, "order_id", run)
    return tables.run_rows(OUTCOMES, run)


class ApiBatch:
    """One batch of API requests, judged as a whole against the stored source tables.

    The tables lie in ``state_dir`` (by default a new folder under the shared one) and are filled from
    ``data_dir`` at first. What the batch decides is stored under its name ``run`` before a table changes,
    so the batch can be repeated after a stop, and once it has ended it changes nothing.
    """

    def __init__(self, spark: SparkSession, data_dir: str, at: dt.datetime = DEFAULT_RUN_AT,
                 state_dir: str | None = None, run: str = "first"):
        self.frames = RetailFrames(spark, data_dir, at)
        self.tables = Tables(spark, state_dir or work_dir(spark, "api"))
        self.at, self.run = at, run

    @cached_property
    def authorized(self) -> DataFrame:
        return materialize(api.request_authorization(self.frames.table("api_requests"), self.frames.table("app_users")))

    @cached_property
    def customers(self) -> DataFrame:
        load_source_tables(self.tables, self.frames, [CUSTOMERS])
        return self.tables.read(CUSTOMERS)

    @cached_property
    def inserted_customers(self) -> tuple[DataFrame, DataFrame]:
        outcomes, rows = api.customer_inserts(self.authorized, self.customers, self.at)
        return (self.tables.once("api.customer_inserts", self.run, lambda: outcomes),
                self.tables.once("api.new_customers", self.run, lambda: rows))

    @cached_property
    def updated_customers(self) -> tuple[DataFrame, DataFrame]:
        """Outcomes, and the customers with an accepted update as they stand after it."""
        outcomes, table = api.customer_updates(self.authorized, self.customers)
        outcomes = self.tables.once("api.customer_updates", self.run, lambda: outcomes)
        changed = outcomes.where("status_code = 200").select("customer_id").distinct()
        return outcomes, self.tables.once("api.updated_customers", self.run, lambda: table.join(changed, "customer_id", "left_semi"))

    @cached_property
    def inserted_orders(self) -> tuple[DataFrame, DataFrame]:
        # The greatest existing order id is the same over raw versions as over the newest
        # ones, so the id base needs no deduplication.
        orders = self.tables.read(ORDERS) if self.tables.exists(ORDERS) else self.frames.orders_raw
        outcomes, rows = api.order_inserts(self.authorized, self.customers, orders, self.inserted_customers[1], self.at)
        return (self.tables.once("api.order_inserts", self.run, lambda: outcomes),
                self.tables.once("api.inserted_orders", self.run, lambda: rows))

    @cached_property
    def activity(self) -> DataFrame:
        """The log rows of the batch, appended to the activity log."""
        load_source_tables(self.tables, self.frames, [ACTIVITY])
        events = api.activity_rows(self.authorized, self.inserted_customers[0], self.updated_customers[0], self.inserted_orders[0])
        return self.tables.once(ACTIVITY, self.run, lambda: api.activity_log_append(
            events, self.tables.other_runs(ACTIVITY, self.run, "id bigint"), self.at))

    def write_new_customers(self) -> None:
        self.tables.upsert(self.inserted_customers[1].drop("request_seq"), CUSTOMERS, "customer_id", f"{self.run}-inserts")

    def write_updated_customers(self) -> None:
        self.tables.upsert(self.updated_customers[1], CUSTOMERS, "customer_id", f"{self.run}-updates")

    def write_new_orders(self) -> None:
        new = self.inserted_orders[1].drop("request_seq")
        load_source_tables(self.tables, self.frames, [ORDERS])
        self.tables.upsert(new, ORDERS, "order_id", self.run)

    def apply(self) -> DataFrame:
        """Decide everything, then write all tables; returns the new log rows."""
        log = self.activity
        self.write_new_customers()
        self.write_updated_customers()
        self.write_new_orders()
        return log


def request_authorization(spark: SparkSession, data_dir: str) -> DataFrame:
    return ApiBatch(spark, data_dir).authorized.select("request_seq", "username", "role", "auth_status")


def customer_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return api.customer_request_validation(ApiBatch(spark, data_dir).authorized).select("request_seq", "valid")


def order_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return api.order_request_validation(ApiBatch(spark, data_dir).authorized).select("request_seq", "valid")


def customer_inserts(spark: SparkSession, data_dir: str, at: dt.datetime = DEFAULT_RUN_AT,
                     state_dir: str | None = None, run: str = "first") -> DataFrame:
    """Create customers in the stored customer table; returns each request's outcome."""
    batch = ApiBatch(spark, data_dir, at, state_dir, run)
    batch.write_new_customers()
    return batch.inserted_customers[0]


def customer_updates(spark: SparkSession, data_dir: str, at: dt.datetime = DEFAULT_RUN_AT,
                     state_dir: str | None = None, run: str = "first") -> DataFrame:
    """Update customers in the stored customer table; returns each request's outcome."""
    batch = ApiBatch(spark, data_dir, at, state_dir, run)
    batch.write_updated_customers()
    return batch.updated_customers[0]


def order_inserts(spark: SparkSession, data_dir: str, at: dt.datetime = DEFAULT_RUN_AT,
                  state_dir: str | None = None, run: str = "first") -> DataFrame:
    """Create orders in the stored order table; returns each request's outcome."""
    batch = ApiBatch(spark, data_dir, at, state_dir, run)
    batch.write_new_orders()
    return batch.inserted_orders[0]


def activity_log_append(spark: SparkSession, data_dir: str, at: dt.datetime = DEFAULT_RUN_AT,
                        state_dir: str | None = None, run: str = "first") -> DataFrame:
    """Log the batch's accepted writes and logins in the stored activity log; returns the new rows."""
    return ApiBatch(spark, data_dir, at, state_dir, run).activity


def user_seed_load(spark: SparkSession, data_dir: str, at: dt.datetime = DEFAULT_RUN_AT,
                   state_dir: str | None = None) -> DataFrame:
    """Write the user table with the default users that were missing."""
    tables = Tables(spark, state_dir or work_dir(spark, "users"))
    load_source_tables(tables, RetailFrames(spark, data_dir), [USERS])
    return tables.replace(materialize(api.user_seed_load(tables.read(USERS), at)), USERS)
