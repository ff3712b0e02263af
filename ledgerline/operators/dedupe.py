"""Newest version per key.

``row_number() = 1`` over a key partition is planned with a partial
``WindowGroupLimit`` before the shuffle, so even a key that holds a third of
all rows (or the group of NULL keys) reaches the reducer as one row per input
partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

# Column types that cannot be sort keys.
_UNSORTABLE = (MapType,)

# Tie-break columns after the newest ``_ingested_at``, compared ascending with NULL lowest.
CUSTOMER_TIE_BREAK = ("name", "email", "phone", "city", "created_at", "_source_system")
ORDER_TIE_BREAK = ("customer_id", "product_name", "quantity", "amount", "order_date", "created_at",
                   "_source_system")


def dedupe_latest(df: DataFrame, keys: Sequence[str], newest_first: Sequence[Column],
                  tie_break: Sequence[str] = ()) -> DataFrame:
    """Keep one row per ``keys`` (NULL keys form one group): the first by
    ``newest_first``, then ``tie_break`` ascending (NULL lowest), then every
    remaining column, so the choice never depends on input order."""
    rest = [c for c in df.columns if c not in keys and c not in tie_break
            and not isinstance(df.schema[c].dataType, _UNSORTABLE)]
    order = list(newest_first) + [F.col(c).asc_nulls_first() for c in list(tie_break) + rest]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def latest_customer_versions(raw: DataFrame) -> DataFrame:
    return dedupe_latest(raw, ["customer_id"], [F.col("_ingested_at").desc_nulls_last()], CUSTOMER_TIE_BREAK)


def latest_order_versions(raw: DataFrame) -> DataFrame:
    return dedupe_latest(raw, ["order_id"], [F.col("_ingested_at").desc_nulls_last()], ORDER_TIE_BREAK)


def source_rows(latest: DataFrame, key: str) -> DataFrame:
    """Source customers / orders: the newest versions with a non-NULL key, raw values."""
    return latest.filter(F.col(key).isNotNull())

