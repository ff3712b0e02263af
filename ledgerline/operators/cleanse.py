"""Cleansing: standardize, validate by ordered rules, split into kept and quarantined rows.

Every row lands on exactly one side: a single ``when`` chain names the first
failing rule, and a rule that evaluates to NULL counts as failed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.text import digits_only, is_valid_email, lower_trimmed, title_words, trim_spaces
from ledgerline.operators.dedupe import latest_customer_versions, latest_order_versions
from ledgerline.operators.joins import flag_reference
from ledgerline.session import ts_lit

REASON = "_quarantine_reason"
QUARANTINED_AT = "_quarantined_at"
UNKNOWN_CITY = "Unknown"


def standardize_customers(df: DataFrame) -> DataFrame:
    """name, city: trim spaces and title-case words; email: trim and lower-case;
    phone: digits only. NULL stays NULL; other columns pass through."""
    return df.withColumns({
        "name": title_words("name"),
        "city": title_words("city"),
        "email": lower_trimmed("email"),
        "phone": digits_only("phone"),
    })


def standardize_orders(df: DataFrame) -> DataFrame:
    """Trim spaces around ``product_name``; nothing else changes."""
    return df.withColumn("product_name", trim_spaces("product_name"))


def customer_rules() -> list[tuple[str, Column]]:
    """(reason, condition a kept row satisfies), in the order reasons are assigned."""
    return [
        ("email_null", F.col("email").isNotNull()),
        ("email_invalid_format", is_valid_email("email")),
        ("customer_id_null", F.col("customer_id").isNotNull()),
    ]


def order_rules(flag: str = "_has_customer") -> list[tuple[str, Column]]:
    return [
        ("amount_not_positive", F.col("amount") > 0),
        ("quantity_not_positive", F.col("quantity") > 0),
        ("customer_id_not_found", F.col(flag)),
    ]


def classify(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> DataFrame:
    """Add ``_quarantine_reason``: the first failing rule, NULL when all pass."""
    reason = F.lit(None).cast("string")
    for name, ok in reversed(list(rules)):
        reason = F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)).otherwise(reason)
    return df.withColumn(REASON, reason)


def kept(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col(REASON).isNull()).drop(REASON)


def rejected(classified: DataFrame, at: dt.datetime) -> DataFrame:
    return classified.filter(F.col(REASON).isNotNull()).withColumn(QUARANTINED_AT, ts_lit(at))


def split_by_rules(df: DataFrame, rules: Sequence[tuple[str, Column]],
                   at: dt.datetime) -> tuple[DataFrame, DataFrame]:
    c = classify(df, rules)
    return kept(c), rejected(c, at)


def classify_customers(raw: DataFrame) -> DataFrame:
    """Newest version per key, standardized, with the rejection reason (or NULL)."""
    return classify(standardize_customers(latest_customer_versions(raw)), customer_rules())


def label_unknown_city(df: DataFrame) -> DataFrame:
    city = F.col("city")
    return df.withColumn("city", F.when(city.isNull() | (city == ""), F.lit(UNKNOWN_CITY)).otherwise(city))


def silver_customers(raw: DataFrame, classified: DataFrame | None = None) -> DataFrame:
    """Cleansed customers: valid e-mail and id; a NULL or empty city becomes ``Unknown``."""
    classified = classified if classified is not None else classify_customers(raw)
    return label_unknown_city(kept(classified))


def quarantine_customers(raw: DataFrame, at: dt.datetime, classified: DataFrame | None = None) -> DataFrame:
    """Rejected customer groups with their first failing rule; no city default."""
    classified = classified if classified is not None else classify_customers(raw)
    return rejected(classified, at)


def classify_orders(raw: DataFrame, customers: DataFrame) -> DataFrame:
    """Newest order versions, product trimmed, with the rejection reason (or NULL).
    ``customers`` are the cleansed customers."""
    latest = standardize_orders(latest_order_versions(raw))
    flagged = flag_reference(latest, customers, "customer_id", "_has_customer")
    return classify(flagged, order_rules("_has_customer")).drop("_has_customer")


def silver_orders(raw: DataFrame, customers: DataFrame, classified: DataFrame | None = None) -> DataFrame:
    classified = classified if classified is not None else classify_orders(raw, customers)
    return kept(classified)


def quarantine_orders(raw: DataFrame, customers: DataFrame, at: dt.datetime,
                      classified: DataFrame | None = None) -> DataFrame:
    classified = classified if classified is not None else classify_orders(raw, customers)
    return rejected(classified, at)


def email_validity(raw: DataFrame) -> DataFrame:
    """One row per distinct stored e-mail value (NULL included) and whether it is well formed."""
    return raw.select("email").distinct().withColumn("is_valid", is_valid_email("email"))


def lookup(df: DataFrame, column: str, keys: DataFrame | Sequence) -> DataFrame:
    """Rows whose ``column`` equals one of ``keys`` (a list, pushed into the scan, or a key frame)."""
    if isinstance(keys, DataFrame):
        return df.join(keys.select(column).distinct(), column, "left_semi")
    return df.filter(F.col(column).isin(list(keys)))
