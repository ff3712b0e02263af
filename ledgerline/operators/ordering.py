"""Global numbering without funnelling rows through one task.

A window with ``orderBy`` and no ``partitionBy`` moves every row into a single
partition. :func:`number_rows` instead range-partitions the rows on the sort
key, numbers them inside each partition and adds the sizes of the preceding
partitions. Only one row per partition (a bounded, broadcast table) is shared.

The range-partitioned rows are stored once (``checkpoint``) with their
partition and position: two separate range shuffles may sample different
bounds, so partition sizes must come from the very rows that were numbered.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import materialize


def number_rows(df: DataFrame, order_by: Sequence[Column], name: str = "row_no",
                start: int | Column = 1, partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order_by`` order, plus ``start - 1``.

    ``order_by`` must be a total order (add a unique tie-break) so the numbering
    is deterministic and survives recomputation after a lost executor.
    ``start`` may be a column, e.g. a broadcast ``max(id) + 1``.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = (df.repartitionByRange(n, *order_by)
                .sortWithinPartitions(*order_by)
                .withColumn("_part", F.spark_partition_id()))
    # monotonically_increasing_id = (partition << 33) + position inside the partition
    local = materialize(ranged.withColumn(
        "_pos", F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("long"), 33)))
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("_part", F.coalesce(before, F.lit(0)).alias("_before"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (local.join(F.broadcast(offsets), "_part")
                 .withColumn(name, (F.col("_before") + F.col("_pos") + start_col).cast("long"))
                 .drop("_part", "_pos", "_before"))


def running_before(df: DataFrame, key: Sequence[str], order_by: str, sums: Mapping[str, Column] | None = None,
                   newest: Mapping[str, Column] | None = None, partitions: int | None = None) -> DataFrame:
    """Add aggregates over the rows of the same ``key`` that come before each row in ``order_by`` order.

    ``sums`` maps names to numbers that are added up (0 before the first row), ``newest`` to values of which
    the last one that is not NULL is kept. ``order_by`` must be unique within a key. A key may hold any share
    of the rows: they are partitioned by ranges of key and order, each partition is aggregated by itself, and
    only the first key of a partition takes over what earlier partitions hold of it.
    """
    spark, sums, newest = df.sparkSession, dict(sums or {}), dict(newest or {})
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    dated = {name: F.when(value.isNotNull(), F.struct(F.col(order_by).alias("at"), value.alias("value")))
             for name, value in newest.items()}
    valued = df.withColumns({f"_v_{name}": value for name, value in (sums | dated).items()})

    def over(values: str, window) -> dict[str, Column]:
        return {f"{values}{name}": (F.sum if name in sums else F.max)(f"_v_{name}").over(window) for name in sums | dated}

    if n == 1:
        alone = valued.withColumns(over("_e_", Window.partitionBy(*key).orderBy(order_by).rowsBetween(Window.unboundedPreceding, -1)))
        return alone.select(*df.columns, *[F.coalesce(f"_e_{name}", F.lit(0)).alias(name) for name in sums],
                            *[F.col(f"_e_{name}")["value"].alias(name) for name in newest])
    rows = materialize(valued.repartitionByRange(n, *key, order_by).withColumn("_part", F.spark_partition_id()))
    earlier = Window.partitionBy("_part", *key).orderBy(order_by).rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("_part", *key).agg(*[(F.sum if name in sums else F.max)(f"_v_{name}").alias(f"_v_{name}")
                                               for name in sums | dated])
    before = Window.partitionBy(*key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # At most one row for each partition.
    carried = (totals.withColumns(over("_c_", before) | {"_parts_before": F.count(F.lit(1)).over(before)})
               .where("_parts_before > 0")
               .select(F.col("_part").alias("_to"), *[F.col(c).alias(f"_k_{c}") for c in key], *[f"_c_{name}" for name in sums | dated]))
    same = F.col("_part") == F.col("_to")
    for c in key:
        same = same & F.col(c).eqNullSafe(F.col(f"_k_{c}"))
    joined = rows.withColumns(over("_e_", earlier)).join(F.broadcast(carried), same, "left")
    added = [(F.coalesce(f"_e_{name}", F.lit(0)) + F.coalesce(f"_c_{name}", F.lit(0))).alias(name) for name in sums]
    return joined.select(*df.columns, *added, *[F.greatest(f"_e_{name}", f"_c_{name}")["value"].alias(name) for name in newest])


def rank_small(df: DataFrame, order_by: Sequence[Column], name: str = "rank") -> DataFrame:
    """1-based position for a frame already cut to a handful of rows (after a top-k)."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order_by)))


def top_k(df: DataFrame, order_by: Sequence[Column], n: int, name: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order_by`` order with their rank.

    Planned as a per-partition top-k followed by a merge of at most
    ``n`` rows per partition (``TakeOrderedAndProject``).
    """
    return rank_small(df.orderBy(*order_by).limit(n), order_by, name)
