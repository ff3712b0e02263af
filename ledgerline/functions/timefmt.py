"""Time helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def iso_utc(c: Column | str) -> Column:
    """Read ISO-8601 text without a zone (with or without a fraction) as a UTC instant.

    Appending ``Z`` makes the result independent of the session time zone;
    text that already carries a zone is read as it is.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.concat(c, F.lit("Z")).try_cast("timestamp"), c.try_cast("timestamp"))
