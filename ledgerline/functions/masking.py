"""Role-aware column masks and the city row filter.

A reader is privileged when their groups contain ``admins`` or
``data_engineers``. These functions compute views; they are not a security
boundary, since anyone with file access can read the stored tables.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Groups that see unmasked, unfiltered customer data.
PRIVILEGED_GROUPS = ("admins", "data_engineers")
# Cities an unprivileged reader may see.
VISIBLE_CITIES = ("Chennai", "Bangalore", "Hyderabad")


def is_privileged(groups: Iterable[str]) -> bool:
    """Exact, case-sensitive group match."""
    groups = set(groups or ())
    return any(g in groups for g in PRIVILEGED_GROUPS)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def email_mask(c: Column | str) -> Column:
    """``***@`` + the text between the first ``@`` and the next ``@`` or the end.
    NULL, and a value without ``@``, give NULL."""
    domain = F.get(F.split(_col(c), "@"), 1)
    return F.concat(F.lit("***@"), domain)


def phone_mask(c: Column | str) -> Column:
    """Six ``*`` + the last four characters (the whole value when shorter)."""
    return F.concat(F.lit("******"), F.right(_col(c), F.lit(4)))


def mask_email(c: Column | str, groups: Iterable[str]) -> Column:
    return _col(c) if is_privileged(groups) else email_mask(c)


def mask_phone(c: Column | str, groups: Iterable[str]) -> Column:
    return _col(c) if is_privileged(groups) else phone_mask(c)


def city_row_filter(c: Column | str, groups: Iterable[str],
                    allowed: Iterable[str] = VISIBLE_CITIES) -> Column:
    """True for rows the reader may see; a NULL city is hidden."""
    if is_privileged(groups):
        return F.lit(True)
    return F.coalesce(_col(c).isin(list(allowed)), F.lit(False))


def register_sql_functions(spark: SparkSession, groups: Iterable[str]) -> None:
    """Register ``mask_email``, ``mask_phone`` and ``city_filter`` as temporary SQL
    functions bound to the reader's groups, for SQL users of the governed views."""
    priv = "true" if is_privileged(groups) else "false"
    cities = ", ".join(f"'{c}'" for c in VISIBLE_CITIES)
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION mask_email(e STRING) RETURNS STRING "
              f"RETURN CASE WHEN {priv} THEN e ELSE concat('***@', get(split(e, '@'), 1)) END")
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION mask_phone(p STRING) RETURNS STRING "
              f"RETURN CASE WHEN {priv} THEN p ELSE concat('******', right(p, 4)) END")
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION city_filter(c STRING) RETURNS BOOLEAN "
              f"RETURN {priv} OR coalesce(c IN ({cities}), false)")
