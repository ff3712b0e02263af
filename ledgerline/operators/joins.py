"""Key joins that never multiply rows of the driving table.

A key that a large part of all rows shares, or NULL, would send them all to one task.
``join_spread`` deals the rows of each key out to several.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS = 16


def join_spread(rows: DataFrame, per_key: DataFrame, key: str, spread_by: str | Column, how: str = "inner",
                parts: int = PARTS) -> DataFrame:
    """Join ``rows`` with the one row that ``per_key`` has for each ``key``.

    The rows of a key are dealt out in ``parts`` by ``spread_by``, and ``per_key`` is
    repeated for each part, so a common key is not joined in one task. It is repeated by a cross
    join, whose size Spark knows: it takes an exploded table for as small as before, and may
    broadcast it through the driver.
    """
    part = F.pmod(F.xxhash64(spread_by), F.lit(parts))
    numbers = rows.sparkSession.range(parts).withColumnRenamed("id", "_part")
    repeated = per_key.crossJoin(F.broadcast(numbers))
    return rows.withColumn("_part", part).join(repeated, [key, "_part"], how).drop("_part")


def _distinct_keys(parent: DataFrame, key: str) -> DataFrame:
    return parent.select(key).filter(F.col(key).isNotNull()).distinct()


def flag_reference(child: DataFrame, parent: DataFrame, key: str, flag: str) -> DataFrame:
    """Add boolean ``flag``: the row's ``key`` is non-NULL and present in ``parent``."""
    keys = _distinct_keys(parent, key).withColumn(flag, F.lit(True))
    return (join_spread(child, keys, key, F.struct(*child.columns), "left")
            .select(*child.columns, F.coalesce(F.col(flag), F.lit(False)).alias(flag)))


def enrich(df: DataFrame, dim: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Attach ``columns`` of the dimension row with the same ``key``; unmatched rows keep NULLs.
    ``dim`` must be unique on ``key``."""
    return df.join(dim.select(key, *columns), key, "left")


def enrich_with_customers(df: DataFrame, customers: DataFrame,
                          columns: Sequence[str] = ("name", "city")) -> DataFrame:
    return enrich(df, customers, "customer_id", columns)


def orphan_rows(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Rows of ``child`` whose key is NULL or absent from ``parent`` (repeats kept)."""
    return join_spread(child, _distinct_keys(parent, key), key, F.struct(*child.columns), "left_anti").select(
        *child.columns)


def customer_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Source customers paired with their source orders; customers without orders drop out."""
    return (join_spread(orders.select("order_id", "customer_id", "amount", "quantity", "order_date"),
                        customers.select("customer_id", "name", "city"), "customer_id", "order_id")
            .select("order_id", "customer_id", "name", "city", "amount", "quantity", "order_date"))


def orders_with_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders with the name and city of their customer; unmatched ones keep NULLs."""
    return (join_spread(orders.select("order_id", "customer_id", "amount", "order_date"),
                        customers.select("customer_id", "name", "city"), "customer_id", "order_id", "left")
            .select("order_id", "customer_id", "amount", "order_date", "name", "city"))
