"""Remove passages that a corpus has more than once.

A passage counts from ``WINDOW`` consecutive words on. Each document is cut into blocks of
``BLOCK`` words that do not overlap; any window of 2 * BLOCK - 1 words or more holds a whole
block of its own document. So the blocks are the index, every rolling run of ``BLOCK``
words of all documents probes it, and only the surroundings of blocks that are found
elsewhere are compared in full windows, which extends each hit to the whole repeat.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.chunks import (
    KEYS, chunk_documents, contains, find_elsewhere, inside_texts, keys_by_bucket, window_hashes, word_hashes)

WINDOW = 35

# Bits of a block's hash beyond its bucket. Chance hits only cost a comparison later.
BLOCK_BITS = 32


def _block_hits(words: np.ndarray, counts: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of ``block`` words, which lie in one text, and which of these start a block."""
    runs = window_hashes(words, block) if len(words) >= block else words[:0]
    inside = inside_texts(counts, block, len(runs))
    starts = np.repeat(np.cumsum(counts) - counts, counts)[:len(runs)]
    return runs, inside, inside & ((np.arange(len(runs)) - starts) % block == 0)


def remove_repeats(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Each row of ``documents`` without the words of repeated passages.

    A word goes if any window of ``window`` words over it also starts anywhere else, in
    the same or another document, so no copy of a passage stays. Returns ``doc_id, text,
    n_words, n_removed``; ``text`` joins the kept words by single spaces and is empty for
    NULL and empty texts. Repeated rows are copies of each other like any others.
    """
    block = (window + 1) // 2
    dealt, n_buckets = chunk_documents(documents.select("doc_id", "text"))

    def probes(texts: pd.DataFrame) -> pd.DataFrame:
        words, counts = word_hashes(texts["text"])
        runs, inside, blocks = _block_hits(words, counts, block)
        return keys_by_bucket(int(texts["chunk"].iloc[0]), runs[inside], runs[blocks], n_buckets, BLOCK_BITS)

    def extended(texts: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        words, counts = word_hashes(texts["text"])
        if len(words) < window:
            return pd.DataFrame(columns=["bucket", "chunk", "probes", "anchors"])
        runs, inside, blocks = _block_hits(words, counts, block)
        hit = np.zeros(len(runs), bool)
        hit[inside] = contains(found, runs[inside], n_buckets, BLOCK_BITS)
        at = np.flatnonzero(hit & blocks)
        windows = window_hashes(words, window)
        near = np.zeros(len(words) + 1, np.int64)  # windows that hold a found block
        np.add.at(near, np.maximum(at + block - window, 0), 1)
        np.add.at(near, at + 1, -1)
        keys = windows[(np.cumsum(near)[:len(windows)] > 0) & inside_texts(counts, window, len(windows))]
        return keys_by_bucket(int(texts["chunk"].iloc[0]), keys, keys, n_buckets)

    def kept(texts: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        words, counts = word_hashes(texts["text"])
        gone = np.zeros(len(words) + 1, np.int64)
        if len(words) >= window:
            windows = window_hashes(words, window)
            inside = np.flatnonzero(inside_texts(counts, window, len(windows)))
            again = inside[contains(found, windows[inside], n_buckets)]
            gone[again] += 1
            gone[again + window] -= 1
        stays = np.cumsum(gone)[:-1] == 0
        left, removed = [], []
        for text, own in zip(texts["text"], np.split(stays, np.cumsum(counts)[:-1])):
            left.append(b" ".join(w for w, stay in zip((text or "").encode().split(), own) if stay).decode())
            removed.append(len(own) - int(own.sum()))
        return pd.DataFrame({"doc_id": texts["doc_id"], "text": left, "n_words": counts, "n_removed": removed})

    by_chunk = dealt.groupBy("chunk")
    blocks = find_elsewhere(by_chunk.applyInPandas(probes, KEYS))
    windows = find_elsewhere(by_chunk.cogroup(blocks.groupBy("chunk")).applyInPandas(extended, KEYS))
    return by_chunk.cogroup(windows.groupBy("chunk")).applyInPandas(
        kept, "doc_id long, text string, n_words long, n_removed long")
