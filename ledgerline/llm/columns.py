"""Keep the columns that an operator doesn't use out of its way, whatever their names are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def set_aside(documents: DataFrame, *used: str) -> DataFrame:
    """The ``used`` columns, and all others in a struct ``others``."""
    others = [c for c in documents.columns if c not in used]
    return documents.select(*used, (F.struct(*others) if others else F.lit(None)).alias("others"))


def put_back(rows: DataFrame, documents: DataFrame, *used: str, added: tuple[str, ...] = ()) -> DataFrame:
    """The columns of ``documents`` in their order, and after them those that the operator ``added``."""
    return rows.select(*[F.col(c) if c in used else F.col("others")[c].alias(c) for c in documents.columns], *added)
