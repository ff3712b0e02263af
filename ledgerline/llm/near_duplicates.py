"""Group documents that share most of their text, with BagMinHash signatures.

A text is the multiset of its runs of ``SHINGLE`` words, compared by weighted Jaccard
similarity. For each run and each level of its count, a Poisson process throws points
in time at the slots of the signature; a slot keeps the earliest. Levels double in
width, and a point within a level counts only up to the run's own count, so two texts
agree in a slot with a chance equal to their similarity, and only early points are ever
made. Texts that agree in a whole band of slots are candidates. All texts of a band are
compared with the likely original first. Texts that this leaves apart, though bands connect
them, are then compared with all of their family, exactly and in blocks of a bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.chunks import mixed, window_hashes, word_hashes
from ledgerline.llm.columns import put_back, set_aside
from ledgerline.llm.links import linked_groups
from ledgerline.operators.joins import join_spread
from ledgerline.session import materialize

SHINGLE = 5
SIMILARITY = 0.8
# At a similarity of 0.8, a pair shares no band with a chance of 1 in 100,000.
BANDS, ROWS = 30, 5
# Runs of words that a block of a family holds, and that signatures are made of at once.
BLOCK_RUNS = 1_000_000
# Texts whose keys may be broadcast to pick them out before a shuffle (8 bytes each).
BROADCAST_KEYS = 200_000
# Texts that one copy of a likely original is compared with.
PAIRS = 256

# Step between the states of a stream of random bits (splitmix64).
STREAM = 0x9E3779B97F4A7C15


def _uniform(bits: np.ndarray) -> np.ndarray:
    return ((bits >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0 ** -53


def shingles(text: str | None, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of ``size`` words as hashes, and their counts; a shorter text is one run."""
    words, _ = word_hashes([text])
    if not len(words):
        return words, np.zeros(0, np.int64)
    return np.unique(window_hashes(words, min(size, len(words))), return_counts=True)


def bag_signatures(bags: list[tuple[np.ndarray, np.ndarray]], slots: int) -> np.ndarray:
    """Earliest time in each slot, one row for each bag; bags may not be empty."""
    runs, counts = (np.concatenate(part) for part in zip(*bags))
    of = np.repeat(np.arange(len(bags)), [len(bag[0]) for bag in bags])
    points, level, bottom, top = [], 0, 0, 1
    while bottom < counts.max():
        inside = counts > bottom
        seeds = mixed(runs[inside] + np.uint64((level + 1) * STREAM % (1 << 64)))
        points.append((of[inside], seeds, np.full(len(seeds), bottom), np.full(len(seeds), top - bottom), counts[inside]))
        level, bottom, top = level + 1, top, 2 * top
    levels = [np.concatenate(part) for part in zip(*points)]
    until = slots * (np.log(slots) + 4) / np.bincount(of, counts)
    signatures, unfilled = np.full((len(bags), slots), np.inf), np.ones(len(bags), bool)
    while unfilled.any():
        of, state, at, span, own = (part[unfilled[levels[0]]] for part in levels)
        time = np.zeros(len(state))
        while len(state):
            state = mixed(state + np.uint64(STREAM))
            time = time - np.log(_uniform(state)) / span
            early = time <= until[of]
            of, state, time, at, span, own = (part[early] for part in (of, state, time, at, span, own))
            place = mixed(state ^ np.uint64(0xA0761D6478BD642F))
            counted = at + (_uniform(place) * span).astype(np.int64) < own
            slot = (mixed(place) % np.uint64(slots)).astype(np.int64)
            np.minimum.at(signatures.reshape(-1), (of * slots + slot)[counted], time[counted])
        unfilled = ~np.isfinite(signatures).all(axis=1)
        until *= 2
    return signatures


def bag_similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two multisets of hashes."""
    _, in_a, in_b = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    common = int(np.minimum(a[1][in_a], b[1][in_b]).sum())
    return common / max(1, int(a[1].sum() + b[1].sum()) - common)


def _band_keys(bags: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    times = bag_signatures(bags, BANDS * ROWS).view(np.uint64).reshape(-1, BANDS, ROWS)
    bands = np.tile(np.arange(BANDS, dtype=np.uint64), (len(bags), 1))
    for i in range(ROWS):
        bands = mixed(bands * np.uint64(31) + times[:, :, i])
    return bands.view(np.int64)


def _bands(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        keys, bags, size = [], [], 0
        for key, text in texts.itertuples(index=False):
            bag = shingles(text)
            if len(bag[0]):
                keys.append(key)
                bags.append(bag)
                size += len(bag[0])
            if size > BLOCK_RUNS // 4:
                yield pd.DataFrame({"text_key": keys, "bands": list(_band_keys(bags))})
                keys, bags, size = [], [], 0
        if bags:
            yield pd.DataFrame({"text_key": keys, "bands": list(_band_keys(bags))})


def _similar(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    last, bag = None, None
    for ours, theirs in batches:
        similarity = []
        for a, b in zip(ours, theirs):
            if b != last:  # many texts in a row are compared with the same one
                last, bag = b, shingles(b)
            similarity.append(bag_similarity(shingles(a), bag))
        yield pd.Series(similarity, dtype="float64")


def _texts_of(named: DataFrame, texts: DataFrame) -> DataFrame:
    """``text_key, text`` once for each key in ``named``; ``texts`` may have a text more than once.

    Other texts are not shuffled, unless there are too many keys to broadcast.
    """
    if named.count() <= BROADCAST_KEYS:
        texts = texts.join(F.broadcast(named.select("text_key")), "text_key", "left_semi")
    else:
        texts = texts.join(named, "text_key", "left_semi")
    return texts.groupBy("text_key").agg(F.first("text").alias("text"))


def similar_pairs(pairs: DataFrame, texts: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The pairs ``(a, b)`` of text keys whose texts are similar enough, compared exactly.

    The text of ``b`` is sent out once for every ``PAIRS`` texts that it is compared with.
    """
    texts = _texts_of(materialize(pairs.select(F.explode(F.array("a", "b")).alias("text_key")).distinct()), texts)
    parts = materialize(pairs.groupBy("b").agg(F.ceil(F.count(F.lit(1)) / PAIRS).cast("int").alias("parts")))
    dealt = join_spread(pairs, parts, "b", "a").select(
        F.col("a").alias("text_key"), "b", F.pmod(F.xxhash64("a"), F.col("parts")).cast("int").alias("part"))
    with_text = dealt.join(texts, "text_key").select(F.col("text_key").alias("a"), F.col("text").alias("text_a"), "b", "part")
    centres = texts.join(parts.withColumnRenamed("b", "text_key"), "text_key").select(
        F.col("text_key").alias("b"), F.col("text").alias("text_b"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    compare = F.pandas_udf(_similar, "double")
    return with_text.join(centres, ["b", "part"]).withColumn("similarity", compare("text_a", "text_b")).where(
        F.col("similarity") >= similarity).select("a", "b")


def centre_pairs(banded: DataFrame) -> DataFrame:
    """Pair each text with the centre of each of its bands.

    ``banded`` has ``text_key, band, place``; the centre is the text with the smallest place.
    """
    centres = (banded.groupBy("band").agg(F.min(F.struct("place", "text_key")).alias("centre"), F.count(F.lit(1)).alias("n"))
               .where("n > 1").select("band", F.col("centre.text_key").alias("b")))
    return (join_spread(banded, centres, "band", "text_key").where("text_key != b")
            .select(F.col("text_key").alias("a"), "b").distinct())


def _by_company(bands: DataFrame) -> DataFrame:
    """Bands that several texts have, with a ``place`` for each text.

    Texts that share their bands with the most others come first: a family's original.
    """
    company = bands.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = materialize(join_spread(bands, company, "band", "text_key"))
    return shared.join(shared.groupBy("text_key").agg((-F.sum("n")).alias("place")), "text_key").drop("n")


def _elements(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Runs of each text as a set: the second, third, ... copy of a run is an element of its own."""
    for texts in batches:
        sets = []
        for runs, counts in map(shingles, texts):
            copy = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            sets.append(mixed(np.repeat(runs, counts) + copy.astype(np.uint64) * np.uint64(STREAM)).tobytes())
        yield pd.Series(sets)


def block_links(block: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Links from the strays of a block to its members, one for each group that a stray reaches.

    ``block`` has ``text_key, group, stray, elements``.
    """
    sets = [np.frombuffer(elements, np.uint64) for elements in block["elements"]]
    stray, keys, groups = (block[name].to_numpy() for name in ("stray", "text_key", "group"))
    members = np.flatnonzero(~stray)
    links = []
    if len(members):
        sizes = np.array([len(sets[i]) for i in members])
        elements, owner = np.concatenate([sets[i] for i in members]), np.repeat(np.arange(len(members)), sizes)
        order = np.argsort(elements)
        elements, owner = elements[order], owner[order]
        for i in np.flatnonzero(stray):
            own = np.sort(sets[i])
            start, end = np.searchsorted(elements, own), np.searchsorted(elements, own, "right")
            found = end - start
            places = np.arange(found.sum()) + np.repeat(start - np.cumsum(found) + found, found)
            common = np.bincount(owner[places], minlength=len(members))
            near = members[common >= similarity * (len(own) + sizes - common)]
            near = near[groups[near] != groups[i]]
            links += [(keys[i], keys[near[j]]) for j in np.unique(groups[near], return_index=True)[1]]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def stray_links(pairs: DataFrame, groups: DataFrame, texts: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Links between ``groups`` that the compared ``pairs`` did not show.

    Pairs connect texts to families. In each family of several groups, the texts outside
    the largest group are strays. They are compared with all texts of the family: both are
    dealt into blocks of about ``BLOCK_RUNS`` runs, and every block of strays meets every
    block of members in a task of its own.
    """
    families = linked_groups(pairs).select(F.col("node").alias("text_key"), F.col("group").alias("family"))
    placed = materialize(families.join(groups, "text_key", "left").withColumn("group", F.coalesce("group", "text_key")))
    parts = placed.groupBy("family", "group").agg(F.count(F.lit(1)).alias("n"))
    split = (parts.groupBy("family").agg(F.max_by("group", F.struct("n", "group")).alias("main"), F.sum("n").alias("n"),
                                         F.count(F.lit(1)).alias("groups"))
             .where("groups > 1 AND n > 2").select("family", "main"))  # two texts have been compared
    open_texts = materialize(join_spread(placed, split, "family", "text_key"))
    sets = materialize(_texts_of(open_texts, texts).select(
        "text_key", F.pandas_udf(_elements, "binary")("text").alias("elements")).join(open_texts, "text_key")
        .withColumn("stray", F.col("group") != F.col("main")))
    runs = F.octet_length("elements") / 8
    def blocks(of: Column) -> Column:
        return F.ceil(F.sum(F.when(of, runs).otherwise(0)) / BLOCK_RUNS).cast("int")
    dealt = join_spread(sets, sets.groupBy("family").agg(blocks(F.lit(True)).alias("n_members"),
                                                         blocks(F.col("stray")).alias("n_strays")), "family", "text_key")
    def block(n: str) -> Column:
        return F.pmod(F.xxhash64("text_key"), F.col(n)).cast("int")
    def every(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    columns = ["family", "text_key", "group", "elements"]
    members = dealt.select(*columns, F.lit(False).alias("stray"), block("n_members").alias("m"), every("n_strays").alias("s"))
    strays = dealt.where("stray").select(*columns, "stray", every("n_members").alias("m"), block("n_strays").alias("s"))
    return members.unionByName(strays).groupBy("family", "m", "s").applyInPandas(
        lambda rows: block_links(rows, similarity), "a long, b long")


def similar_groups(signed: DataFrame, texts: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``text_key, group`` for texts that are linked to a similar one, directly or over others."""
    def grouped(links: DataFrame) -> DataFrame:
        return materialize(linked_groups(links).withColumnRenamed("node", "text_key"))
    bands = signed.select("text_key", F.explode("bands").alias("band"))
    pairs = materialize(centre_pairs(_by_company(bands)))
    groups = grouped(similar_pairs(pairs, texts, similarity))
    more = materialize(stray_links(pairs, groups, texts, similarity))
    if more.isEmpty():
        return groups
    return grouped(more.unionByName(groups.select(F.col("text_key").alias("a"), F.col("group").alias("b"))))


def _grouped(documents: DataFrame, similarity: float) -> DataFrame:
    """``doc_id, text_key, group`` for every row; ``group`` is the key of one of the group's texts."""
    keyed = documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    signed = materialize(keyed.select("text_key", "text").mapInPandas(_bands, "text_key long, bands array<long>")
                         .groupBy("text_key").agg(F.first("bands").alias("bands")))
    groups = similar_groups(signed, keyed.select("text_key", "text"), similarity)
    return materialize(join_spread(keyed.select("doc_id", "text_key"), groups, "text_key", "doc_id", "left")
                       .withColumn("group", F.coalesce("group", "text_key")))


def group_near_duplicates(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, text_key, group_id`` for every row of ``documents``.

    ``group_id`` is the smallest ``doc_id`` of the documents that are linked by similar
    texts, directly or over others. Equal texts are one text from the start, also empty
    and NULL ones among themselves. A text without a similar one is its own group.
    """
    grouped = _grouped(documents, similarity)
    first = (grouped.groupBy("group").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n"))
             .where("n > 1").select("group", "first", F.lit(True).alias("shared")))
    return join_spread(grouped, first, "group", "doc_id", "left").select(
        "doc_id", "text_key", F.when(F.col("shared"), F.col("first")).otherwise(F.col("doc_id")).alias("group_id"))


def drop_near_duplicates(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One document of each group, the one with the smallest ``doc_id``; all columns kept.

    Of rows in a group that repeat this id, one stays. Unrelated texts stay also where ids
    repeat or are NULL.
    """
    order = F.struct(F.isnull("doc_id").alias("missing"), "doc_id", "text_key")
    kept = (_grouped(documents, similarity).groupBy("group").agg(F.min(order).alias("first"))
            .select(F.struct("first.doc_id").alias("_id"), F.col("first.text_key").alias("_key")))
    marked = set_aside(documents, "doc_id", "text").withColumns({"_id": F.struct("doc_id"), "_key": F.xxhash64("text")})
    one = marked.join(kept, ["_id", "_key"], "left_semi").dropDuplicates(["_id", "_key"])
    return put_back(one, documents, "doc_id", "text")
