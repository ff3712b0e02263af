"""Merge cleansed customers who are one person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.joins import join_spread


def duplicate_customers(customers: DataFrame) -> DataFrame:
    """``customer_id, survivor_id`` of each customer whose e-mail one with a smaller id has as well."""
    first = customers.groupBy("email").agg(F.min("customer_id").alias("survivor_id"))
    return (join_spread(customers.select("customer_id", "email"), first, "email", "customer_id")
            .where("customer_id != survivor_id").select("customer_id", "survivor_id"))


def move_orders(orders: DataFrame, duplicates: DataFrame) -> DataFrame:
    """``orders`` with the survivor in place of each customer that is merged away."""
    moved = join_spread(orders, duplicates, "customer_id", F.struct("order_id", "created_at"), "left")
    return moved.withColumn("customer_id", F.coalesce("survivor_id", "customer_id")).select(*orders.columns)


def moved_totals(orders: DataFrame, duplicates: DataFrame) -> DataFrame:
    """``duplicates`` with the number of orders that move and their revenue; both 0 without any."""
    sums = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("moved_orders"), F.sum("amount").alias("moved_revenue"))
    return duplicates.join(sums, "customer_id", "left").select(
        "customer_id", "survivor_id", F.coalesce("moved_orders", F.lit(0)).alias("moved_orders"),
        F.coalesce("moved_revenue", F.lit(0)).cast("decimal(22,2)").alias("moved_revenue"))
