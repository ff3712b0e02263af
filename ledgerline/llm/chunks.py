"""Compare every window or word of a corpus with all others without a row for each.

Documents are dealt into chunks of a bounded size by a hash. A chunk sorts its keys,
deals them into buckets by value and sends each bucket one compressed array. The bucket
sees that part of the keys of all chunks and sends back, to each chunk, one compressed
answer. Both ways, a key that a chunk has a thousand times travels once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 8 << 20

KEYS = "bucket int, chunk int, probes binary, anchors binary"
FOUND = "chunk int, bucket int, found binary"


def chunk_documents(documents: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> tuple[DataFrame, int]:
    """``documents`` with a column ``chunk``, and the number of chunks, from the size of all texts."""
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_chunks = max(parts, -(-size // chunk_bytes))
    return documents.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_chunks)).cast("int")), n_chunks


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit integers (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the white-space separated words of all texts in a row, and each text's word count."""
    parts = []
    for text in texts:
        words = (text or "").encode().split()
        parts.append(np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)))
    return np.concatenate([np.zeros(0, np.uint64), *parts]), np.array([len(p) for p in parts], np.int64)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each position on, as far as there are so many.

    Windows of twice the length are made of two shorter ones, so the work grows with the
    logarithm of ``size``.
    """
    factor = 0x9E3779B97F4A7C15
    power = lambda n: np.uint64(pow(factor, n, 1 << 64))
    total, length = None, 0
    piece, piece_length = words, 1
    while True:
        if size & piece_length:
            if total is None:
                total = piece
            else:
                n = max(len(piece) - length, 0)
                total = total[:n] * power(piece_length) + piece[length:]
            length += piece_length
        if length == size:
            break
        piece = piece[:-piece_length] * power(piece_length) + piece[piece_length:]
        piece_length *= 2
    total = total ^ (total >> np.uint64(32))
    return total * np.uint64(0xD6E8FEB86659FD93)


def inside_texts(counts: np.ndarray, size: int, n_windows: int) -> np.ndarray:
    """Which windows over the words of all texts in a row lie within one text."""
    left = np.repeat(np.cumsum(counts), counts) - np.arange(counts.sum())
    return left[:n_windows] >= size


def pack(values: np.ndarray) -> bytes:
    """Ascending unsigned integers as compressed differences."""
    steps = np.diff(values.astype(np.uint64), prepend=np.uint64(0))
    return zstandard.compress(steps.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8)
    return np.cumsum(np.ascontiguousarray(planes.reshape(8, -1).T).view(np.uint64).ravel(), dtype=np.uint64)


def _cut(keys: np.ndarray, n_buckets: int, bits: int) -> np.ndarray:
    """Keys without their last bits: what names the bucket and ``bits`` more are left."""
    return keys >> np.uint64(max(64 - bits - n_buckets.bit_length(), 0))


def keys_by_bucket(chunk: int, probes: np.ndarray, anchors: np.ndarray, n_buckets: int,
                   bits: int = 64) -> pd.DataFrame:
    """One row for each bucket with the distinct probes and anchors that fall into it.

    Buckets are equal ranges of keys, so sorted keys are dealt by cutting them up; ``bits`` beyond the bucket are kept.
    """
    edges = _cut(np.array([(b << 64) // n_buckets for b in range(1, n_buckets)], np.uint64), n_buckets, bits)
    def dealt(keys: np.ndarray) -> list[np.ndarray]:
        keys = np.sort(_cut(keys, n_buckets, bits))
        keys = keys[np.diff(keys, prepend=~keys[:1]) != 0]
        return np.split(keys, np.searchsorted(keys, edges))
    rows = [(b, chunk, pack(p), pack(a)) for b, (p, a) in enumerate(zip(dealt(probes), dealt(anchors))) if len(p)]
    return pd.DataFrame(rows, columns=["bucket", "chunk", "probes", "anchors"])


def find_elsewhere(keys: DataFrame) -> DataFrame:
    """For each chunk and bucket, the anchors that are also among the probes of another chunk."""
    def compare(bucket: pd.DataFrame) -> pd.DataFrame:
        probes = np.sort(np.concatenate([unpack(p) for p in bucket["probes"]]))
        shared = np.unique(probes[1:][probes[1:] == probes[:-1]])
        found = [np.intersect1d(unpack(a), shared, assume_unique=True) for a in bucket["anchors"]]
        return pd.DataFrame({"chunk": bucket["chunk"], "bucket": bucket["bucket"],
                             "found": [pack(f) if len(f) else None for f in found]}).dropna(subset="found")
    return keys.groupBy("bucket").applyInPandas(compare, FOUND)


def contains(found: pd.DataFrame, keys: np.ndarray, n_buckets: int, bits: int = 64) -> np.ndarray:
    """Which keys another chunk has, or this one more than once."""
    keys = _cut(keys, n_buckets, bits)
    own = np.sort(keys)
    shared = np.unique(np.concatenate([own[1:][own[1:] == own[:-1]], *map(unpack, found["found"])]))
    # Most keys are told apart by their last bits.
    last = np.uint64((1 << 22) - 1)
    marked = np.zeros(1 << 22, bool)
    marked[shared & last] = True
    hit = marked[keys & last]
    maybe = np.flatnonzero(hit)
    hit[maybe] = shared[np.minimum(np.searchsorted(shared, keys[maybe]), len(shared) - 1)] == keys[maybe]
    return hit
