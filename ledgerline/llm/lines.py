"""Remove lines that a corpus has already, also with one word changed.

Lines are compared by their words. Two lines of ``NEAR_WORDS`` words or more are near
when one word was replaced, added or left out. Every line that could have a near one (it
shares its first or second half with a different line) emits its deletion variants: itself
without each one of its words, as hashed keys. Variants that different lines have are joined;
the place of the gap and the lengths then tell whether one edit leads from line to line.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.chunks import mixed
from ledgerline.llm.columns import put_back, set_aside
from ledgerline.operators.joins import join_spread
from ledgerline.session import materialize

NEAR_WORDS = 8
# Bytes of text whose lines are hashed at once.
PART = 1 << 20

FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)

HALVES = ("first_half", "second_half", "first_less", "second_less")
LINES = "doc_id long, text_key long, line_no int, whole long, " + ", ".join(f"{name} long" for name in HALVES)
VARIANTS = "doc_id long, line_no int, whole long, gap int, variant long"
# In place of a gap, for a line that is whole.
NO_GAP = -1


SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


@lru_cache(maxsize=4)
def _power_table(base: int, size: int) -> np.ndarray:
    table = np.full(size, base, np.uint64)
    table[0] = 1
    return np.cumprod(table, dtype=np.uint64)


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``, from 1 on, modulo 2 ** 64."""
    return _power_table(base, max(PART, 1 << n.bit_length()))[:n]


class Runs:
    """Hash of any run of values: each value times a power of ``FACTOR``, from running sums in one step."""

    def __init__(self, values: np.ndarray):
        self.powers = powers(FACTOR, len(values))
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers(INVERSE, len(values)), out=self.sums[1:])

    def run(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the values from ``start`` up to ``end``; runs may not be empty."""
        return self.powers[end - 1] * (self.sums[end] - self.sums[start])


class LineWords(Runs):
    """Hashed words of many lines in a row; each line has a word."""

    def __init__(self, words: np.ndarray, starts: np.ndarray):
        super().__init__(words)
        self.starts, self.ends = starts, np.append(starts[1:], len(words))
        self.counts = self.ends - starts

    def wholes(self) -> np.ndarray:
        return self.run(self.starts, self.ends)

    def halves(self) -> list[pa.Array]:
        """Hashes of the halves that one edit leaves alone, for partners as long or one word off; NULL for short lines."""
        start, end, n = self.starts, self.ends, self.counts
        keys = []
        for size, absent in ((n // 2, n < NEAR_WORDS), ((n - 1) // 2, (n < NEAR_WORDS) | (n % 2 == 1))):
            size = np.maximum(size, 1)
            for side, part in enumerate((self.run(start, start + size), self.run(end - size, end))):
                keys.append(pa.array((part + (2 * size + side).astype(np.uint64) * np.uint64(FACTOR)).view(np.int64), mask=absent))
        return keys

    def variants(self, line: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(line, gap, hash)`` of each line without its first, second, ... word."""
        n = self.counts[line]
        of = np.repeat(line, n)
        gap = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        start, end = self.starts[of], self.ends[of]
        before = (self.sums[start + gap] - self.sums[start]) * np.uint64(INVERSE)
        return of, gap, self.powers[end - 1] * (before + self.sums[end] - self.sums[start + gap + 1])


def _split_texts(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, LineWords]]:
    """The row and number of each line with a word, and the lines' words, for some texts at a time."""
    texts = batch.column("text").fill_null("").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    row = 0
    while row < len(texts):
        end_row = max(row + 1, int(np.searchsorted(offsets, offsets[row] + PART, "right")) - 1)
        text, bounds = data[offsets[row]:offsets[end_row]], offsets[row:end_row + 1] - offsets[row]
        space = SPACE[text]
        edge = np.zeros(len(text) + 1, bool)  # places between bytes where one text ends and the next begins
        edge[bounds] = True
        starts = np.flatnonzero(~space & (edge[:-1] | np.append(True, space[:-1])[:len(text)]))
        ends = np.flatnonzero(~space & (edge[1:] | np.append(space[1:], True)[:len(text)])) + 1
        if len(starts):
            of = np.searchsorted(bounds, starts, "right") - 1
            feeds = np.append(0, np.cumsum(text == 10))
            number = feeds[starts] - feeds[bounds[of]]
            first = np.flatnonzero(np.append(True, (of[1:] != of[:-1]) | (number[1:] != number[:-1])))
            words = mixed(Runs(text.astype(np.uint64) + np.uint64(1)).run(starts, ends))
            yield of[first] + row, number[first].astype(np.int32), LineWords(words, first)
        row = end_row


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, numbers, words in _split_texts(batch):
            of = pa.array(rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(of), batch.column("text_key").take(of), pa.array(numbers),
                 pa.array(words.wholes().view(np.int64)), *words.halves()], ["doc_id", "text_key", "line_no", "whole", *HALVES])


def _variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Variants of the lines that the column ``line_nos`` lists."""
    for batch in batches:
        listed = batch.column("line_nos")
        wanted = np.repeat(np.arange(len(listed)), listed.value_lengths().to_numpy()) << 32 | listed.flatten().to_numpy()
        for rows, numbers, words in _split_texts(batch):
            chosen = np.flatnonzero(np.isin(rows << 32 | numbers, wanted))
            whole = words.wholes()
            of, gap, variant = words.variants(chosen)
            of, gap = np.concatenate([chosen, of]), np.concatenate([np.full(len(chosen), NO_GAP), gap])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows[of])), pa.array(numbers[of]), pa.array(whole[of].view(np.int64)),
                 pa.array(gap.astype(np.int32)), pa.array(np.concatenate([whole[chosen], variant]).view(np.int64))],
                ["doc_id", "line_no", "whole", "gap", "variant"])


def _several(rows: DataFrame, key: str, *more) -> DataFrame:
    """Keys that different lines have."""
    grouped = rows.groupBy(key).agg(F.min("whole").alias("least"), F.max("whole").alias("most"), *more)
    return grouped.where("least != most").drop("least", "most")


def _candidates(lines: DataFrame) -> DataFrame:
    """``doc_id, text_key, line_nos``: where each line that shares a half with a different one stands first."""
    halves = lines.select("whole", F.explode(F.array(*HALVES)).alias("half")).where("half IS NOT NULL")
    shared = join_spread(halves, _several(halves, "half"), "half", "whole").select("whole").distinct()
    first = (join_spread(lines.select("doc_id", "line_no", "text_key", "whole"), shared, "whole", "doc_id")
             .groupBy("whole").agg(F.min(F.struct("doc_id", "line_no", "text_key")).alias("first")))
    return first.groupBy("first.doc_id", "first.text_key").agg(F.collect_list("first.line_no").alias("line_nos"))


def _near_lines(lines: DataFrame, documents: DataFrame) -> DataFrame:
    """``whole`` of the distinct lines that lie one edit from an earlier one."""
    wanted = _candidates(lines).select(F.struct("doc_id").alias("_id"), "text_key", "line_nos")
    texts = documents.select(F.struct("doc_id").alias("_id"), F.xxhash64("text").alias("text_key"), "text").join(
        wanted, ["_id", "text_key"])
    variants = materialize(texts.select("_id.doc_id", "text", "line_nos").mapInArrow(_variants, VARIANTS)
                           .select("whole", "gap", "variant", F.struct("doc_id", "line_no").alias("place")))
    is_whole = F.col("gap") == NO_GAP
    shared = _several(variants, "variant", F.min(F.when(is_whole, F.col("place"))).alias("shorter"),
                      F.min(F.when(~is_whole, F.col("place"))).alias("longer"))
    met = materialize(join_spread(variants, shared, "variant", "whole"))
    one_word_off = met.where(F.when(is_whole, F.col("longer") < F.col("place")).otherwise(F.col("shorter") < F.col("place")))
    same_gap = met.where(~is_whole).select("whole", "place", F.struct("variant", "gap").alias("key"))
    replaced = join_spread(same_gap, _several(same_gap, "key", F.min("place").alias("earliest")), "key", "whole").where(
        "place > earliest")
    return one_word_off.select("whole").unionByName(replaced.select("whole")).distinct()


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """Each row of ``documents`` with only those lines in ``text`` that no earlier line is equal or near to.

    Earlier means a smaller ``doc_id`` (NULL first), then a smaller line number; what is
    earlier is judged on the input, so a line goes even if the one before it goes too. A
    struct ``lines`` with ``n_lines`` (lines with a word) and ``n_removed`` is added,
    replacing a column of that name. Lines without words stay. NULL texts stay NULL. Rows
    that repeat an id and text are the same document and keep the same lines.
    """
    documents = documents.drop("lines")
    keyed = documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    lines = materialize(keyed.mapInArrow(_lines, LINES))
    place = F.struct("doc_id", "line_no", "text_key")
    equal = (lines.groupBy("whole").agg(F.min(place).alias("first"), F.max(place).alias("last"))
             .where("first != last").select("whole", "first"))
    near = _near_lines(lines, documents).withColumn("near", F.lit(True))
    repeated = equal.join(near, "whole", "full")
    removed = (
        join_spread(lines.select("doc_id", "line_no", "text_key", "whole"), repeated, "whole", "doc_id")
        .where(F.col("near").isNotNull() | (place != F.col("first")))
        .groupBy(F.struct("doc_id").alias("_id"), "text_key").agg(F.collect_set("line_no").alias("gone")))
    joined = set_aside(documents, "doc_id", "text").withColumns({"_id": F.struct("doc_id"), "text_key": F.xxhash64("text")}).join(
        removed, ["_id", "text_key"], "left")
    split = F.split("text", "\n")
    left = F.array_join(F.filter(split, lambda line, i: ~F.array_contains("gone", i)), "\n")
    with_word = F.size(F.filter(split, lambda line: line.rlike(r"[^\x09-\x0D\x20]")))
    counts = F.struct(F.when(F.col("text").isNull(), 0).otherwise(with_word).cast("long").alias("n_lines"),
                      F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).cast("long").alias("n_removed"))
    cleaned = joined.withColumns({"text": F.when(F.size("gone") > 0, left).otherwise(F.col("text")), "lines": counts})
    return put_back(cleaned, documents, "doc_id", "text", added=("lines",))
