"""Encode documents with a byte-level BPE vocabulary and decode them again.

A corpus has far fewer distinct words than words. Every document is split into
pre-tokens; each chunk of documents asks for the ids of its distinct pre-tokens, which
are shuffled by value over the whole corpus, encoded once each, and sent back to the
chunks that asked. There they are put together by position.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
import xxhash
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.chunks import chunk_documents

# Contractions, words, numbers and signs with the space before them, and white space.
PRE_TOKEN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
             r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")

WORDS = "bucket int, chunk int, words binary"
ENCODED = "chunk int, words binary, ids binary"


def vocabulary_file(name: str = "byte_bpe_multi_50k.tiktoken") -> str:
    """A vocabulary in the folder that the environment variable TOKENIZER_DIR names."""
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file: base64 and number on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@dataclass(frozen=True)
class SharedRanks:
    """Ranks that were broadcast, told apart by the file they come from."""
    path: str
    table: Broadcast = field(compare=False)


def pack_items(items: list[bytes]) -> bytes:
    """A list of byte strings as one compressed value."""
    lengths = np.array([len(items), *map(len, items)], np.uint32)
    return zstandard.compress(lengths.tobytes() + b"".join(items), 1)


def unpack_items(data: bytes) -> list[bytes]:
    data = zstandard.decompress(data)
    n = int.from_bytes(data[:4], "little")
    ends = 4 * (n + 1) + np.cumsum(np.frombuffer(data, np.uint32, n, 4), dtype=np.int64)
    return [data[start:end] for start, end in zip([4 * (n + 1), *ends.tolist()], ends.tolist())]


@functools.lru_cache(maxsize=2)
def _whole_pieces(ranks: SharedRanks) -> tiktoken.Encoding:
    """An encoding that takes any string as one pre-token; built once in each worker process."""
    return tiktoken.Encoding("pieces", pat_str=r"(?s:.+)", mergeable_ranks=ranks.table.value, special_tokens={})


def pack_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The documents of each chunk in a batch as one compressed value, so that texts are shuffled small."""
    for batch in batches:
        table = pa.table(batch)
        for chunk in pc.unique(table["chunk"]).to_pylist():
            sink, part = pa.BufferOutputStream(), table.filter(pc.equal(table["chunk"], chunk)).select(["doc_id", "text"])
            with pa.ipc.new_stream(sink, part.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
                writer.write_table(part)
            yield pa.RecordBatch.from_arrays([pa.array([chunk], pa.int32()), pa.array([sink.getvalue().to_pybytes()], pa.binary())],
                                             names=["chunk", "texts"])


def unpack_texts(packed: pd.Series) -> Iterator[tuple[int | None, str]]:
    """``doc_id, text`` of all documents in packed values; NULL texts are empty."""
    for data in packed:
        for batch in pa.ipc.open_stream(data):
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                yield doc_id, text.as_py() or ""


def encode_documents(documents: DataFrame, ranks_path: str, decoded: bool = False) -> DataFrame:
    """``doc_id, n_tokens, ids`` for every row of ``documents``, and with ``decoded`` the bytes that the ids stand for.

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers. NULL and empty
    texts have no tokens. Texts are encoded whole, each match of ``PRE_TOKEN`` by itself,
    and special tokens are ordinary text.
    """
    ranks = SharedRanks(ranks_path, documents.sparkSession.sparkContext.broadcast(read_ranks(ranks_path)))
    dealt, n_buckets = chunk_documents(documents.select(F.col("doc_id").cast("long"), "text"))

    def distinct(texts: pd.DataFrame) -> pd.DataFrame:
        find, words = regex.compile(PRE_TOKEN).findall, set()
        for _, text in unpack_texts(texts["texts"]):
            words.update(find(text))
        buckets: dict[int, list[bytes]] = {}
        for word in sorted(word.encode() for word in words):
            buckets.setdefault(xxhash.xxh3_64_intdigest(word) % n_buckets, []).append(word)
        return pd.DataFrame([(b, texts["chunk"].iloc[0], pack_items(ws)) for b, ws in buckets.items()],
                            columns=["bucket", "chunk", "words"])

    def encode(bucket: pd.DataFrame) -> pd.DataFrame:
        encoding, known, answers = _whole_pieces(ranks), {}, []
        for data in bucket["words"]:
            words = unpack_items(data)
            for word in words:
                if word not in known:
                    known[word] = np.array(encoding.encode_ordinary(word.decode()), np.uint32).tobytes()
            answers.append(pack_items([known[word] for word in words]))
        return pd.DataFrame({"chunk": bucket["chunk"], "words": bucket["words"], "ids": answers})

    def assemble(texts: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        find, ids_of = regex.compile(PRE_TOKEN).findall, {}
        for words, ids in zip(answers["words"], answers["ids"]):
            ids_of.update(zip((word.decode() for word in unpack_items(words)), unpack_items(ids)))
        rows, token = [], _token_bytes(ranks).__getitem__ if decoded else None
        for doc_id, text in unpack_texts(texts["texts"]):
            ids = b"".join(map(ids_of.__getitem__, find(text)))
            rows.append((doc_id, len(ids) // 4, ids, *([join_tokens(ids, token)] if decoded else [])))
        return pd.DataFrame(rows, columns=columns).astype({"doc_id": "Int64"})

    columns = ["doc_id", "n_tokens", "ids", *(["decoded"] if decoded else [])]
    by_chunk = dealt.mapInArrow(pack_texts, "chunk int, texts binary").groupBy("chunk")
    encoded = by_chunk.applyInPandas(distinct, WORDS).groupBy("bucket").applyInPandas(encode, ENCODED)
    return by_chunk.cogroup(encoded.groupBy("chunk")).applyInPandas(
        assemble, "doc_id long, n_tokens long, ids binary" + ", decoded binary" * decoded)


@functools.lru_cache(maxsize=2)
def _token_bytes(ranks: SharedRanks) -> dict[int, bytes]:
    """The bytes of each id; built once in each worker process."""
    return {rank: token for token, rank in ranks.table.value.items()}


def join_tokens(ids: bytes, token: Callable[[int], bytes]) -> bytes:
    return b"".join(map(token, np.frombuffer(ids, np.uint32).tolist()))


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Add ``decoded``: the bytes that ``ids`` stand for, looked up in the table of token bytes."""
    ranks = read_ranks(ranks_path)
    table = encoded.sparkSession.sparkContext.broadcast({rank: token for token, rank in ranks.items()})

    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        token = table.value.__getitem__
        for batch in batches:
            yield pd.Series([join_tokens(ids, token) for ids in batch])

    return encoded.withColumn("decoded", F.pandas_udf(decode, "binary")("ids"))
