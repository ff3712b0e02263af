"""Revenue marts. Orders are aggregated per customer before any join, so the
join sees one row per customer and a hot customer costs no more than any other."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.cleanse import UNKNOWN_CITY
from ledgerline.operators.joins import enrich_with_customers
from ledgerline.session import ts_lit

MONEY = "decimal(22,2)"


def _per_customer(orders: DataFrame) -> DataFrame:
    return orders.groupBy("customer_id").agg(
        F.sum("amount").alias("total_revenue"),
        F.count("order_id").alias("order_count"),
        F.count(F.lit(1)).alias("_rows"),
    )


def customer_sales(orders: DataFrame, customers: DataFrame, at: dt.datetime) -> DataFrame:
    """Per buying customer: summed amount, orders with an id, average amount
    (over all its orders) as a double, then name and city."""
    per = _per_customer(orders).withColumn(
        "avg_order_value", F.col("total_revenue").cast("double") / F.col("_rows"))
    return (enrich_with_customers(per, customers, ("name", "city"))
            .select("customer_id", F.col("total_revenue").cast(MONEY).alias("total_revenue"),
                    "order_count", "avg_order_value", "name", "city",
                    ts_lit(at).alias("_built_at")))


def city_revenue(orders: DataFrame, customers: DataFrame, at: dt.datetime) -> DataFrame:
    """Revenue and order count per customer city; a missing city counts as ``Unknown``
    before grouping."""
    per = _per_customer(orders)
    with_city = enrich_with_customers(per, customers, ("city",)).withColumn(
        "city", F.coalesce(F.col("city"), F.lit(UNKNOWN_CITY)))
    return (with_city.groupBy("city")
                     .agg(F.sum("total_revenue").cast(MONEY).alias("revenue"),
                          F.sum("order_count").cast("long").alias("order_count"))
                     .withColumn("_built_at", ts_lit(at)))


def daily_revenue(orders: DataFrame, at: dt.datetime) -> DataFrame:
    """Revenue and order count per order date; NULL dates form one row."""
    return (orders.groupBy("order_date")
                  .agg(F.sum("amount").cast(MONEY).alias("revenue"),
                       F.count("order_id").alias("order_count"))
                  .withColumn("_built_at", ts_lit(at)))


def customer_retention(orders: DataFrame) -> DataFrame:
    """How many customers won in a month buy again in each later month, and for how much.

    A customer is won in the month of their earliest order. Orders without a date don't count.
    Orders are summed per customer and month first, so a customer has one row for each month.
    """
    month = F.trunc("order_date", "month")
    monthly = (orders.where("order_date IS NOT NULL").groupBy("customer_id", month.alias("month"))
               .agg(F.sum("amount").alias("amount"))
               .withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id"))))
    month_no = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    cohorts = monthly.groupBy("cohort_month", month_no.alias("month_no")).agg(
        F.count(F.lit(1)).alias("buyers"), F.sum("amount").cast(MONEY).alias("revenue"))
    # Every customer of a cohort buys in its first month.
    size = F.first("buyers").over(Window.partitionBy("cohort_month").orderBy("month_no"))
    return cohorts.withColumn("cohort_size", size).select(
        "cohort_month", "month_no", "cohort_size", "buyers", (F.col("buyers") / F.col("cohort_size")).alias("retention"), "revenue")
