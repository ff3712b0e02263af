"""Raw-layer ingestion: rows kept exactly as extracted, stamped with time and source."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import ts_lit

DEFAULT_SOURCE_SYSTEM = "crm_primary"


def ingest_raw(df: DataFrame, at: dt.datetime, source_system: str = DEFAULT_SOURCE_SYSTEM) -> DataFrame:
    """Every source row unchanged (repeats and unknown columns kept) plus
    ``_ingested_at`` and ``_source_system``."""
    return df.withColumns({"_ingested_at": ts_lit(at), "_source_system": F.lit(source_system)})
