"""What past extracts say about every night since: customer versions and row counts over time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators import cleanse
from ledgerline.operators.dedupe import CUSTOMER_TIE_BREAK, ORDER_TIE_BREAK, dedupe_latest
from ledgerline.operators.joins import join_spread
from ledgerline.operators.monitoring import AUDITED_TABLES
from ledgerline.session import materialize

TRACKED = ("name", "email", "phone", "city")


def customer_history(raw: DataFrame) -> DataFrame:
    """One row for each time that a customer's name, e-mail, phone and city stayed as they are.

    Values are compared in standard form. ``valid_to`` is when the next row starts, NULL for the
    last one. A value that returns starts a new row; repeated extracts of the same values don't.
    """
    versions = cleanse.standardize_customers(dedupe_latest(
        raw.where("customer_id IS NOT NULL"), ["customer_id", "_ingested_at"], [], CUSTOMER_TIE_BREAK))
    in_time = Window.partitionBy("customer_id").orderBy("_ingested_at")
    values = F.struct(*TRACKED)
    changed = F.row_number().over(in_time) == 1
    changed = changed | ~F.lag(values).over(in_time).eqNullSafe(values)
    starts = versions.withColumn("_starts", changed).where("_starts")
    valid_to = F.lead("_ingested_at").over(in_time)
    return starts.select("customer_id", *TRACKED, F.col("_ingested_at").alias("valid_from"), valid_to.alias("valid_to"),
                         valid_to.isNull().alias("is_current"))


def extract_day(ts: str = "_ingested_at") -> Column:
    """Calendar day (UTC) of the extract time, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int"))


def _nightly_versions(raw: DataFrame, key: str, tie_break: tuple[str, ...]) -> DataFrame:
    """The newest version of each key on every night that has one, from that night (``since``) on ``until`` the next."""
    dated = raw.withColumn("since", extract_day())
    newest = dedupe_latest(dated, [key, "since"], [F.col("_ingested_at").desc_nulls_last()], tie_break)
    return newest.withColumn("until", F.lead("since").over(Window.partitionBy(key).orderBy("since")))


def _changes(rows: DataFrame, table: str, since: str = "since", until: str = "until") -> DataFrame:
    """``table_name, night, change``: rows that enter a table one night and leave it another."""
    steps = F.explode(F.array(F.struct(F.col(since).alias("night"), F.lit(1).alias("change")),
                              F.struct(F.col(until).alias("night"), F.lit(-1).alias("change"))))
    return (rows.select(steps.alias("step")).where("step.night IS NOT NULL").groupBy("step.night")
            .agg(F.sum("step.change").alias("change")).select(F.lit(table).alias("table_name"), "night", "change"))


def _groups_changes(orders: DataFrame, group: str, table: str) -> DataFrame:
    """The same for a mart with one row per ``group``: it enters with its first order and leaves with its last."""
    steps = F.explode(F.array(F.struct(F.col("since").alias("night"), F.lit(1).alias("change")),
                              F.struct(F.col("until").alias("night"), F.lit(-1).alias("change"))))
    moved = (orders.select(F.col(group).alias("group"), steps.alias("step")).where("step.night IS NOT NULL")
             .groupBy("group", "step.night").agg(F.sum("step.change").alias("change")))
    held = F.sum("change").over(Window.partitionBy("group").orderBy("night"))
    enters = (held > 0).cast("int") - (held - F.col("change") > 0).cast("int")
    return (moved.withColumn("enters", enters).groupBy("night").agg(F.sum("enters").alias("change"))
            .select(F.lit(table).alias("table_name"), "night", "change"))


def nightly_row_counts(customers_raw: DataFrame, orders_raw: DataFrame) -> DataFrame:
    """``night, table_name, row_count``: what each night's run would have counted in the nine layer tables.

    A night is a UTC day with an extract; its run sees the rows extracted until then. No night is run
    again: each row enters a table on one night and leaves it on another, and running sums of these
    changes are the counts. An order stands in the cleansed table while its version is valid and its
    customer is a cleansed one.
    """
    customers = materialize(cleanse.label_unknown_city(cleanse.classify(
        cleanse.standardize_customers(_nightly_versions(customers_raw, "customer_id", CUSTOMER_TIE_BREAK)), cleanse.customer_rules()))
        .select("customer_id", "city", "since", "until", F.col(cleanse.REASON).isNull().alias("valid")))
    # At most one stay for each night.
    stays = customers.where("valid").groupBy("customer_id").agg(F.collect_list(F.struct("since", "until", "city")).alias("stays"))
    versions = _nightly_versions(orders_raw, "order_id", ORDER_TIE_BREAK)
    versions = materialize(versions.select("order_id", "customer_id", "order_date", "since", "until",
                                           F.coalesce((F.col("amount") > 0) & (F.col("quantity") > 0), F.lit(False)).alias("valid")))
    far = F.lit("9999-12-31").cast("date")
    stay = (join_spread(versions.where("valid"), stays, "customer_id", F.struct("order_id", "since"))
            .select("customer_id", "order_date", "since", "until", F.explode("stays").alias("stay")))
    until = F.least(F.coalesce("until", far), F.coalesce("stay.until", far))
    cleansed = materialize(stay.select("customer_id", "order_date", F.col("stay.city").alias("city"),
                                       F.greatest("since", "stay.since").alias("since"), until.alias("until"))
                           .where("since < until").withColumn("until", F.nullif("until", far)))
    seen = lambda rows: rows.groupBy("night").agg(F.count(F.lit(1)).alias("change"))
    raw = {"bronze.customers_raw": customers_raw, "bronze.orders_raw": orders_raw}
    changes = [seen(rows.select(extract_day().alias("night"))).select(F.lit(name).alias("table_name"), "night", "change")
               for name, rows in raw.items()]
    changes += [
        _changes(customers.where("valid"), "silver.customers"), _changes(customers.where("NOT valid"), "silver.customers_quarantine"),
        _changes(cleansed, "silver.orders"),
        # Every order is either cleansed or rejected.
        _changes(versions, "silver.orders_quarantine"),
        _changes(cleansed, "silver.orders_quarantine").withColumn("change", -F.col("change")),
        _groups_changes(cleansed, "customer_id", "gold.customer_sales"), _groups_changes(cleansed, "city", "gold.city_revenue"),
        _groups_changes(cleansed, "order_date", "gold.daily_revenue")]
    # From here on there is a row for each night and table.
    changed = materialize(reduce(DataFrame.unionByName, changes).groupBy("table_name", "night").agg(F.sum("change").alias("change")))
    nights = changed.where("table_name LIKE 'bronze.%'").select("night").distinct()
    listed = nights.select("night", F.explode(F.array(*map(F.lit, AUDITED_TABLES))).alias("table_name"))
    so_far = Window.partitionBy("table_name").orderBy("night")
    return (listed.join(changed, ["night", "table_name"], "left")
            .select("night", "table_name", F.sum(F.coalesce("change", F.lit(0))).over(so_far).cast("long").alias("row_count")))


def nightly_anomalies(counts: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Add ``z_score`` and ``is_anomaly``: each night's counts against those of all nights until then."""
    so_far = Window.partitionBy("table_name").orderBy("night")
    spread = F.stddev_samp("row_count").over(so_far)
    z = F.when(spread > 0, F.abs(F.col("row_count") - F.avg("row_count").over(so_far)) / spread).otherwise(0.0)
    return counts.withColumn("z_score", z.cast("double")).withColumn("is_anomaly", F.col("z_score") > threshold)
