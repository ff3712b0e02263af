"""Mine hard negatives: vectors that come close to an anchor but have another label.

Scores are exact inner products of whole numbers, found by table lookups (the method of
the Four Russians). For every eight dimensions of an anchor, a table holds the sums of all
256 subsets of its components. A candidate is stored as bit planes: the n-th bits of eight
components make one byte, which picks the subset that they add. Adding the planes, each
shifted by its place, gives the product.

All anchors meet all candidates, in packed blocks of both. A task takes one cell of the grid of
anchors and candidates at a time, and a cell's size does not grow with the table. First the nearest
vectors of the anchor's own label are kept, then those of other labels within a range of their scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import materialize

# Components are stored as whole multiples of 1 / SCALE.
SCALE = 256
N_POSITIVES, N_NEGATIVES = 5, 10
# A negative's score lies between these percentages of the positive's.
LOWEST_PERCENT, HIGHEST_PERCENT = 30, 90
# Vectors in a packed block. A block's tables take 256 sums for every eight dimensions of an anchor.
CANDIDATES_PER_BLOCK, ANCHORS_PER_BLOCK = 4096, 256
# About how many of each meet in one cell.
CANDIDATES_PER_CELL, ANCHORS_PER_CELL = 16384, 4096

BLOCK = "ids binary, labels binary, planes binary"


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id, label, vector`` with whole components: those of ``scale`` times the value, rounded down.

    Rows without an id, label or vector, or with a component that is NULL or not finite, are left out.
    """
    # NaN counts as greater than infinity.
    finite = F.forall("embedding", lambda v: F.coalesce(F.abs(v.cast("double")) < float("inf"), F.lit(False)))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
            .select(F.col("vec_id").cast("long"), F.col("label").cast("long"),
                    F.transform("embedding", lambda v: F.floor(v.cast("double") * scale)).alias("vector")))


def pack_blocks(rows: DataFrame, size: int) -> DataFrame:
    """Blocks of up to ``size`` rows: their ids and labels as 64-bit integers, and the bit planes of their components."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, size):
                part = whole.slice(first, size)
                packed = [part.column(c).to_numpy().astype("<i8").tobytes() for c in ("vec_id", "label")]
                packed.append(bit_planes(part.column("vector").flatten().to_numpy().reshape(part.num_rows, -1)).tobytes())
                yield pa.RecordBatch.from_arrays([pa.array([p], pa.binary()) for p in packed], names=["ids", "labels", "planes"])
    return rows.select("vec_id", "label", "vector").mapInArrow(pack, BLOCK)


def bit_planes(values: np.ndarray) -> np.ndarray:
    """``planes[b, g, row]``: the b-th bits of components 8g to 8g + 7. The last plane holds the signs."""
    n_bits = int(max(values.max(initial=0), -values.min(initial=0))).bit_length() + 1
    padded = np.pad(values, ((0, 0), (0, -values.shape[1] % 8)))
    return np.stack([np.packbits((padded >> b) & 1, axis=1, bitorder="little").T for b in range(n_bits)])


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """``sums[g, subset, anchor]`` over components 8g to 8g + 7, for all 256 subsets."""
    padded = np.pad(anchors, ((0, 0), (0, -anchors.shape[1] % 8))).T
    sums = np.zeros((len(padded) // 8, 256, len(anchors)), np.int64)
    for bit in range(8):
        sums[:, 1 << bit:2 << bit] = sums[:, :1 << bit] + padded[bit::8, None]
    return sums


def inner_products(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """``scores[candidate, anchor]``, from the signs' plane down: double what is there and add the next."""
    total = np.zeros((planes.shape[2], sums.shape[2]), np.int64)
    for b in reversed(range(len(planes))):
        plane = sum(table[picked] for table, picked in zip(sums, planes[b]))
        total = -plane if b == len(planes) - 1 else 2 * total + plane
    return total


def _compare(candidates: DataFrame, anchors: DataFrame, extra: list[str], pick: Callable[..., list], columns: str) -> DataFrame:
    """Rows that ``pick`` keeps of each anchor and the candidates of one cell, for all cells.

    ``pick`` takes the scores of the candidates for one anchor, their ids and labels, and the anchor's row
    with its ``extra`` columns. Blocks of both are dealt out by a hash, and repeated for each cell they are in.
    """
    names = [c.split()[0] for c in columns.split(", ")]
    n_anchors = anchors.count()
    n_candidates, n_packed = candidates.agg(F.sum(F.length("ids") / 8).cast("long"), F.count(F.lit(1))).first()
    spread = int(candidates.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    across = max(1, -(-n_anchors // ANCHORS_PER_CELL))
    down = max(1, min(spread, n_packed), -(-(n_candidates or 0) // CANDIDATES_PER_CELL))
    n_blocks = across * max(1, -(-n_anchors // (ANCHORS_PER_BLOCK * across)))

    def compare(found: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(found):
            ids, labels = (np.frombuffer(b"".join(found[c]), "<i8") for c in ("ids", "labels"))
            for block in wanted["anchors"]:
                sums = subset_sums(np.array([a["vector"] for a in block], np.int64))
                planes = [np.frombuffer(p, np.uint8).reshape(-1, len(sums), len(i) // 8) for p, i in zip(found["planes"], found["ids"])]
                scores = np.concatenate([inner_products(sums, p) for p in planes])
                rows += [row for a, own in zip(block, np.ascontiguousarray(scores.T)) for row in pick(own, ids, labels, a)]
        return pd.DataFrame(rows, columns=names)

    def repeated(rows: DataFrame, name: str, times: int) -> DataFrame:
        return rows.withColumn(name, F.explode(F.sequence(F.lit(0), F.lit(times - 1))))

    blocks = (anchors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int"))
              .groupBy("block").agg(F.collect_list(F.struct("vec_id", "label", "vector", *extra)).alias("anchors"))
              .select((F.col("block") % across).alias("column"), "anchors"))
    dealt = candidates.withColumn("row", F.pmod(F.xxhash64("ids"), F.lit(down)).cast("int"))
    return (repeated(dealt, "column", across).groupBy("row", "column")
            .cogroup(repeated(blocks, "row", down).groupBy("row", "column")).applyInPandas(compare, columns))


def highest(scores: np.ndarray, ids: np.ndarray, places: np.ndarray, k: int) -> np.ndarray:
    """Those of ``places`` with the ``k`` highest scores, ties by smaller id."""
    if len(places) > k:
        least = np.partition(scores[places], len(places) - k)[len(places) - k]
        places = places[scores[places] >= least]
    return places[np.lexsort((ids[places], -scores[places]))][:k]


def _first(rows: DataFrame, keys: list[str], score: str, other: str, k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.col(score).desc(), F.col(other).asc())
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, n_positives: int = N_POSITIVES, n_negatives: int = N_NEGATIVES,
                        percent: tuple[int, int] = (LOWEST_PERCENT, HIGHEST_PERCENT), scale: int = SCALE) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id, embedding, label``; other columns are ignored. ``is_anchor`` picks the
    anchors by ``vec_id`` or ``label``. An anchor's positives are the ``n_positives`` other rows of its
    label with the highest scores, ties by smaller id. For each, the first ``n_negatives`` rows of
    other labels are returned whose score lies within ``percent`` of the positive's; none can where
    that is negative. Vectors must have one length. Rows that :func:`whole_vectors` leaves out take
    no part, and an anchor that is repeated counts once. An empty table gives no rows.
    """
    low, high = percent
    rows = materialize(whole_vectors(vectors, scale))
    candidates = materialize(pack_blocks(rows, CANDIDATES_PER_BLOCK))
    anchors = rows.where(is_anchor).dropDuplicates(["vec_id"])

    def positives(scores: np.ndarray, ids: np.ndarray, labels: np.ndarray, anchor: dict) -> list:
        own = np.flatnonzero((labels == anchor["label"]) & (ids != anchor["vec_id"]))
        return [(anchor["vec_id"], ids[p], scores[p]) for p in highest(scores, ids, own, n_positives)]

    def negatives(scores: np.ndarray, ids: np.ndarray, labels: np.ndarray, anchor: dict) -> list:
        found, other = [], labels != anchor["label"]
        for positive in anchor["positives"]:
            score = positive["positive_score"]
            near = np.flatnonzero(other & (100 * scores >= low * score) & (100 * scores <= high * score))
            found += [(anchor["vec_id"], positive["positive_id"], score, ids[p], scores[p])
                      for p in highest(scores, ids, near, n_negatives)]
        return found

    nearest = _compare(candidates, anchors, [], positives, "vec_id long, positive_id long, positive_score long")
    chosen = (_first(nearest, ["vec_id"], "positive_score", "positive_id", n_positives)
              .groupBy("vec_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")))
    with_positives = materialize(anchors.join(chosen, "vec_id"))
    close = _compare(candidates, with_positives, ["positives"], negatives,
                     "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return _first(close, ["anchor_id", "positive_id"], "negative_score", "negative_id", n_negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
