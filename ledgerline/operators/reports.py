"""Dashboard, reporting-tool and API read models over the marts and the source.

Several reports combine one-row figures from different tables. They are built
as one aggregate over a union of tagged rows, so no join of any kind is needed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.cleanse import REASON, UNKNOWN_CITY
from ledgerline.operators.ordering import number_rows, top_k

MONEY = "decimal(22,2)"


def revenue_trend(daily: DataFrame) -> DataFrame:
    return daily.select("order_date", "revenue", "order_count").orderBy(F.col("order_date").asc_nulls_first())


def top_customers(sales: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest revenue; ties go to the smaller id."""
    ranked = top_k(sales.select("customer_id", "name", "total_revenue", "order_count"),
                   [F.col("total_revenue").desc_nulls_last(), F.col("customer_id").asc()], n)
    return ranked.select(F.col("rank").cast("int"), "customer_id", "name", "total_revenue", "order_count")


def city_ranking(city_rev: DataFrame) -> DataFrame:
    """Every city ranked by revenue, then city name (code point order)."""
    ranked = number_rows(city_rev.select("city", "revenue", "order_count"),
                         [F.col("revenue").desc_nulls_last(), F.col("city").asc_nulls_first()], "rank")
    return ranked.select(F.col("rank").cast("int"), "city", "revenue", "order_count")


def _tagged(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    return df.select([c.alias(name) for name, c in columns.items()])


def kpi_summary(daily: DataFrame, customers: DataFrame) -> DataFrame:
    """One row: revenue and orders from the daily mart (0 when empty), cleansed customer count."""
    rows = _tagged(daily, {"r": F.col("revenue").cast(MONEY), "o": F.col("order_count").cast("long"),
                           "c": F.lit(0).cast("long")}).unionByName(
        _tagged(customers, {"r": F.lit(None).cast(MONEY), "o": F.lit(None).cast("long"),
                            "c": F.lit(1).cast("long")}))
    return rows.agg(
        F.coalesce(F.sum("r"), F.lit(0)).cast(MONEY).alias("total_revenue"),
        F.coalesce(F.sum("o"), F.lit(0)).cast("long").alias("total_orders"),
        F.coalesce(F.sum("c"), F.lit(0)).cast("long").alias("total_customers"),
    )


def bi_sales_measures(daily: DataFrame, sales: DataFrame) -> DataFrame:
    """One row: revenue and orders (NULL when the mart is empty) and distinct buying customers."""
    rows = _tagged(daily, {"r": F.col("revenue").cast(MONEY), "o": F.col("order_count").cast("long"),
                           "k": F.lit(None).cast("long")}).unionByName(
        _tagged(sales, {"r": F.lit(None).cast(MONEY), "o": F.lit(None).cast("long"),
                        "k": F.col("customer_id").cast("long")}))
    return rows.agg(
        F.sum("r").cast(MONEY).alias("total_revenue"),
        F.sum("o").cast("long").alias("total_orders"),
        F.count_distinct("k").cast("long").alias("buying_customers"),
    )


def approx_buying_customers(orders: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct buyers per order month (HyperLogLog++, mergeable partial sketches)."""
    return (orders.groupBy(F.trunc("order_date", "month").alias("order_month"))
                  .agg(F.approx_count_distinct("customer_id", relative_sd).cast("double").alias("approx_buyers")))


def quarantine_counts(frames_by_label: Mapping[str, DataFrame]) -> DataFrame:
    """One ``source, failed_records`` row per labelled frame, 0 when it is empty."""
    parts = [df.agg(F.count(F.lit(1)).alias("failed_records"))
               .select(F.lit(label).alias("source"), F.col("failed_records").cast("long"))
             for label, df in frames_by_label.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def failed_records_total(*quarantines: DataFrame) -> DataFrame:
    rows = quarantines[0].select(F.lit(1).alias("x"))
    for q in quarantines[1:]:
        rows = rows.unionByName(q.select(F.lit(1).alias("x")))
    return rows.agg(F.count(F.lit(1)).cast("long").alias("failed_records"))


def source_totals(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """API totals over the uncleansed source: revenue (NULL skipped, 0 when none),
    orders and customers."""
    rows = _tagged(orders, {"r": F.col("amount"), "o": F.lit(1).cast("long"), "c": F.lit(0).cast("long")}
                   ).unionByName(
        _tagged(customers, {"r": F.lit(None).cast("decimal(12,2)"), "o": F.lit(0).cast("long"),
                            "c": F.lit(1).cast("long")}))
    return rows.agg(
        F.coalesce(F.sum("r"), F.lit(0)).cast(MONEY).alias("total_revenue"),
        F.coalesce(F.sum("o"), F.lit(0)).cast("long").alias("total_orders"),
        F.coalesce(F.sum("c"), F.lit(0)).cast("long").alias("total_customers"),
    )


def _spend_per_customer(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Source orders summed per customer first, then paired with the customer row."""
    per = orders.groupBy("customer_id").agg(F.sum("amount").alias("total_spent"),
                                            F.count(F.lit(1)).alias("order_count"))
    return per.join(customers.select("customer_id", "name", "city"), "customer_id", "inner")


def source_city_revenue(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Revenue per raw city, highest first; the NULL city is labelled ``Unknown`` after
    grouping and ranks after a literal ``Unknown``."""
    per_city = (_spend_per_customer(customers, orders)
                .groupBy("city").agg(F.sum("total_spent").cast(MONEY).alias("revenue"))
                .withColumn("_was_null", F.col("city").isNull())
                .withColumn("city", F.coalesce(F.col("city"), F.lit(UNKNOWN_CITY))))
    ranked = number_rows(per_city, [F.col("revenue").desc_nulls_last(), F.col("city").asc(),
                                    F.col("_was_null").asc()], "rank")
    return ranked.select(F.col("rank").cast("int"), "city", "revenue")


def source_top_customers(customers: DataFrame, orders: DataFrame, n: int = 5) -> DataFrame:
    spend = _spend_per_customer(customers, orders).select(
        "customer_id", "name", F.col("total_spent").cast(MONEY).alias("total_spent"),
        F.col("order_count").cast("long"))
    ranked = top_k(spend, [F.col("total_spent").desc_nulls_last(), F.col("customer_id").asc()], n)
    return ranked.select(F.col("rank").cast("int"), "customer_id", "name", "total_spent", "order_count")


def dashboard_metrics(customers: DataFrame, orders: DataFrame, n: int = 5) -> DataFrame:
    """The API dashboard as one row: totals plus ranked ``top_customers`` and
    ``revenue_by_city`` arrays (empty, not NULL, when nothing matched)."""
    totals = source_totals(customers, orders)
    top = source_top_customers(customers, orders, n)
    cities = source_city_revenue(customers, orders)
    money = F.lit(None).cast(MONEY)
    none_long = F.lit(None).cast("long")
    top_t = "struct<rank:int,customer_id:bigint,name:string,total_spent:decimal(22,2),order_count:bigint>"
    city_t = "struct<rank:int,city:string,revenue:decimal(22,2)>"
    rows = (totals.select("total_revenue", "total_orders", "total_customers",
                          F.lit(None).cast(top_t).alias("t"), F.lit(None).cast(city_t).alias("c"))
            .unionByName(top.select(money.alias("total_revenue"), none_long.alias("total_orders"),
                                    none_long.alias("total_customers"),
                                    F.struct("rank", "customer_id", "name", "total_spent", "order_count").alias("t"),
                                    F.lit(None).cast(city_t).alias("c")))
            .unionByName(cities.select(money.alias("total_revenue"), none_long.alias("total_orders"),
                                       none_long.alias("total_customers"), F.lit(None).cast(top_t).alias("t"),
                                       F.struct("rank", "city", "revenue").alias("c"))))
    agg = rows.agg(F.max("total_revenue").alias("total_revenue"), F.max("total_orders").alias("total_orders"),
                   F.max("total_customers").alias("total_customers"),
                   F.array_sort(F.collect_list("t")).alias("t"), F.array_sort(F.collect_list("c")).alias("c"))
    return agg.select(
        "total_revenue", "total_orders", "total_customers",
        F.transform("t", lambda x: F.struct(x["customer_id"].alias("customer_id"), x["name"].alias("name"),
                                            x["total_spent"].alias("total_spent"),
                                            x["order_count"].alias("order_count"))).alias("top_customers"),
        F.transform("c", lambda x: F.struct(x["city"].alias("city"), x["revenue"].alias("revenue"))
                    ).alias("revenue_by_city"))


def page(df: DataFrame, order_by: Sequence[Column], skip: int = 0, limit: int = 100) -> DataFrame:
    """One page in ``order_by`` order (planned as a bounded top-(skip+limit))."""
    return df.orderBy(*order_by).offset(skip).limit(limit)


def recent_activity(log: DataFrame, limit: int = 200) -> DataFrame:
    """The ``limit`` entries with the greatest ids, newest first."""
    return log.orderBy(F.col("id").desc()).limit(limit)


def revenue_reconciliation(classified: DataFrame) -> DataFrame:
    """Per order date, what lies between the revenue of the source and that of the marts.

    ``classified`` are the newest versions of all orders with the reason why cleansing rejected them.
    """
    has_id, reason = F.col("order_id").isNotNull(), F.col(REASON)
    parts = {
        "source_revenue": has_id, "bad_amount": has_id & (reason == "amount_not_positive"),
        "bad_quantity": has_id & (reason == "quantity_not_positive"), "no_customer": has_id & (reason == "customer_id_not_found"),
        "without_id": ~has_id & reason.isNull(), "mart_revenue": reason.isNull()}
    return classified.groupBy("order_date").agg(*[
        F.coalesce(F.sum(F.when(part, F.col("amount"))), F.lit(0)).cast(MONEY).alias(name) for name, part in parts.items()])
