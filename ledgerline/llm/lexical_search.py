"""Rank all documents for each of a set of search texts by the rare terms that they share.

The search texts are dealt into blocks of a bounded size, and a block's terms are its
vocabulary. One pass over the documents counts these terms and stores the counts; a
second reads only the counts. There, the terms' weights for a tile of search texts and the
terms' impacts in a tile of documents are multiplied as dense matrices. All values are
whole numbers whose sums stay below 2^53, so float64 gives exact scores in any order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.phrases import words_of
from ledgerline.session import materialize

# Pairs of a search text and one of its terms in a block, on average; a block is sent to every task.
TERMS_PER_BLOCK = 200_000
# Rows and columns of the matrices: search texts, documents and terms.
ITEM_TILE, DOCUMENT_TILE, TERM_TILE = 64, 1024, 4096

# How soon more occurrences of a term stop to count, and how much a text's length matters (percent).
SATURATION, LENGTH_PERCENT = 8, 90
WEIGHT_SCALE, IMPACT_SCALE = 1000, 10 ** 9

# ASCII letters and digits and all bytes of other characters stay, A-Z in lower case; the rest parts terms.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

COUNTS = "doc_id long, n_terms long, terms binary, counts binary"
BEST = pa.schema([("item", pa.int32()), ("doc_id", pa.int64()), ("score", pa.int64())])


class SearchTile(NamedTuple):
    """Search texts of a block with the terms they have, and each term's weight for each text."""

    items: np.ndarray
    terms: np.ndarray
    weights: np.ndarray


def count_terms(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id, n_terms, terms, counts``: how many terms each text has, and the numbers and counts of those
    that are in the vocabulary (as packed 32-bit integers)."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            rows = []
            for text in batch.column("text").cast(pa.binary()):
                words = (text.as_py() or b"").translate(TERM_BYTES).split()
                known = np.fromiter((n for n in map(number, words) if n is not None), np.int32)
                terms, counts = np.unique(known, return_counts=True)
                rows.append((len(words), terms.tobytes(), counts.astype(np.int32).tobytes()))
            n_terms, terms, counts = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_terms, pa.int64()), pa.array(terms, pa.binary()),
                 pa.array(counts, pa.binary())], names=["doc_id", "n_terms", "terms", "counts"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(count, COUNTS)


def document_frequencies(counted: DataFrame, n_vocabulary: int) -> np.ndarray:
    """In how many texts each term of the vocabulary occurs. Each task sends one row for each term it met."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_vocabulary, np.int64)
        for batch in batches:
            for terms in batch.column("terms"):
                total[np.frombuffer(terms.as_py(), np.int32)] += 1
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(met, pa.int64()), pa.array(total[met])], names=["term", "n"])

    found = np.zeros(n_vocabulary, np.int64)
    rows = counted.select("terms").mapInArrow(add_up, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    for row in rows.collect():
        found[row["term"]] = row["n"]
    return found


def search_tiles(item_terms: list[np.ndarray], frequencies: np.ndarray, n_documents: int) -> list[SearchTile]:
    """The weights of a block's search texts, given the numbers of each one's terms."""
    weights = np.array([math.floor(WEIGHT_SCALE * math.log((2 * n_documents + 2) / (2 * n + 1))) for n in frequencies.tolist()])
    tiles = []
    for first in range(0, len(item_terms), ITEM_TILE):
        part = item_terms[first:first + ITEM_TILE]
        terms = np.unique(np.concatenate(part))
        table = np.zeros((len(part), len(terms)))
        for row, own in enumerate(part):
            table[row, np.searchsorted(terms, own)] = weights[own]
        tiles.append(SearchTile(np.arange(first, first + len(part)), terms, table))
    return tiles


def _impacts(batch: pa.RecordBatch, n_documents: int, n_all_terms: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Term, document and impact of every count in a batch."""
    terms = [np.frombuffer(t.as_py(), np.int32) for t in batch.column("terms")]
    counts = np.concatenate([np.frombuffer(c.as_py(), np.int32) for c in batch.column("counts")]).astype(np.int64)
    length = batch.column("n_terms").to_numpy()
    damping = 100 - LENGTH_PERCENT + LENGTH_PERCENT * length * n_documents // max(n_all_terms, 1)
    document = np.repeat(np.arange(len(terms)), [len(t) for t in terms])
    impact = IMPACT_SCALE * counts // (1000 * counts + SATURATION * damping[document])
    return np.concatenate(terms), document, impact


def tile_scores(tile: SearchTile, terms: np.ndarray, document: np.ndarray, impact: np.ndarray, n: int) -> np.ndarray:
    """Scores of ``n`` documents for the search texts of a tile.

    A weight is below 2^16 and an impact below 2^20, so a sum over a tile of terms is below 2^48.
    """
    place = np.minimum(np.searchsorted(tile.terms, terms), len(tile.terms) - 1)
    known = tile.terms[place] == terms
    place, document, impact = place[known], document[known], impact[known]
    scores = np.zeros((len(tile.items), n), np.int64)
    for first in range(0, len(tile.terms), TERM_TILE):
        here = (place >= first) & (place < first + TERM_TILE)
        weights = tile.weights[:, first:first + TERM_TILE]
        dense = np.zeros((weights.shape[1], n))
        dense[place[here] - first, document[here]] = impact[here]
        scores += (weights @ dense).astype(np.int64)
    return scores


def best_of(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores above 0, equal ones by ascending id."""
    places = np.flatnonzero(scores > 0)
    if len(places) > k:
        least = np.partition(scores[places], len(places) - k)[len(places) - k]
        places = places[scores[places] >= least]  # all that tie with the last one
    return places[np.lexsort((ids[places], -scores[places]))][:k]


def _best_documents(counted: DataFrame, tiles: list[SearchTile], n_documents: int, n_all_terms: int, k: int) -> DataFrame:
    """``item, doc_id, score``: the ``k`` best documents of each task for every search text of a block."""
    shared = counted.sparkSession.sparkContext.broadcast(tiles)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64)
        best = {item: (none, none) for tile in shared.value for item in tile.items}
        for whole in batches:
            for first in range(0, whole.num_rows, DOCUMENT_TILE):
                batch = whole.slice(first, DOCUMENT_TILE)
                ids = batch.column("doc_id").to_numpy()
                terms, document, impact = _impacts(batch, n_documents, n_all_terms)
                for tile in shared.value:
                    scores = tile_scores(tile, terms, document, impact, batch.num_rows)
                    for item, row in zip(tile.items, scores):
                        old_ids, old_scores = best[item]
                        new = row >= old_scores[-1] if len(old_scores) == k else row > 0
                        if new.any():
                            all_ids, all_scores = np.append(old_ids, ids[new]), np.append(old_scores, row[new])
                            places = best_of(all_scores, all_ids, k)
                            best[item] = all_ids[places], all_scores[places]
        for item, (ids, scores) in best.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), item), pa.int32()), pa.array(ids), pa.array(scores)],
                                             schema=BEST)

    return counted.mapInArrow(search, "item int, doc_id long, score long")


def rank_documents(documents: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` documents that match each of ``items`` best.

    Only documents with a score above 0 are returned, equal scores by ascending ``doc_id``. Items
    are read by ``item_id`` and ``text``, documents by ``doc_id`` and ``text``; other columns are
    ignored. NULL and empty texts have no terms: such items find nothing, such documents are
    never found. Documents without an id count in the statistics and are not returned, since
    nothing could name them. Each row is a document of its own, so repeated ones are each
    returned. Items that share an id are one text. An empty table gives no rows.
    """
    spark = documents.sparkSession
    spelled = items.select("item_id", F.explode(words_of(F.col("text"))).alias("term")).distinct()
    per_item = materialize(spelled.groupBy("item_id").agg(F.collect_list("term").alias("terms")))
    n_pairs = per_item.agg(F.sum(F.size("terms"))).first()[0] or 0
    blocks = max(1, -(-n_pairs // TERMS_PER_BLOCK))
    found = None
    for block in range(blocks):
        rows = per_item.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        vocabulary = {term.encode(): n for n, term in enumerate(sorted({t for row in rows for t in row["terms"]}))}
        counted = materialize(count_terms(documents, vocabulary).where("n_terms > 0"))
        n_documents, n_all_terms = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
        frequencies = document_frequencies(counted, len(vocabulary))
        # A term that no document has adds nothing to any score.
        item_terms = [np.array([n for n in (vocabulary[t.encode()] for t in row["terms"]) if frequencies[n]], np.int64)
                      for row in rows]
        tiles = search_tiles(item_terms, frequencies, n_documents)
        names = spark.createDataFrame([(n, row["item_id"]) for n, row in enumerate(rows)],
                                      f"item int, item_id {dict(items.dtypes)['item_id']}")
        best = _best_documents(counted.where("doc_id IS NOT NULL"), tiles, n_documents, n_all_terms, k)
        order = Window.partitionBy("item").orderBy(F.col("score").desc(), F.col("doc_id").asc())
        part = (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
                .join(names, "item").select("item_id", "rank", "doc_id", "score"))
        found = part if found is None else found.unionByName(part)
    return found
