"""Store tokenized documents in compressed binary files, in ascending order of their ids.

A file holds the documents' ids, their token counts and their tokens, which the range
coder compresses under a checksum:

    magic | number of documents | document ids (int64) | which ids are NULL (1 byte each)
    | token counts (uint32) | compressed tokens | END
"""

from __future__ import annotations

import functools
import json
import os
import sys
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.binary_files import read_binary_files, write_binary_files
from ledgerline.llm.bpe import PRE_TOKEN
from ledgerline.llm.range_coder import compress_ids, expand_ids

MAGIC = b"TOKENS1\n"
END = b"\nEND"
END_OF_TEXT = 0
# A file is closed at the first document that takes it to so many tokens.
FILE_TOKENS = 2 << 20
# Texts that are split into words at once.
TEXTS = 512
# Words that are encoded at once.
WORDS = 50_000
# A contraction is a word by itself where one may begin.
CONTRACTION = regex.compile("'(?:[stmd]|re|ve|ll)").match


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@functools.cache
def character_kinds() -> np.ndarray:
    """For each code point: 1 white space, 2 letter, 3 number, 0 any other sign."""
    kinds, every = np.zeros(sys.maxunicode + 1, np.uint8), "".join(map(chr, range(sys.maxunicode + 1)))
    for kind, name in enumerate(("White_Space", "L", "N"), 1):
        for run in regex.finditer(rf"\p{{{name}}}+", every):
            kinds[slice(*run.span())] = kind
    return kinds


def split_words(texts: list[str]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The matches of ``PRE_TOKEN`` in all texts in a row, and how many each text has.

    A word begins where the kind of character changes, and takes one space before it along. Of several
    white characters before a word, the last stands apart from the others.
    """
    joined, sizes = "".join(texts), np.array([*map(len, texts)], np.int64)
    points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    kinds = character_kinds()[points]
    white = kinds == 1
    first = np.zeros(len(points) + 1, bool)  # where a text begins, and the end
    first[np.cumsum(sizes) - sizes] = first[-1] = True
    begins = first.copy()
    inner = begins[1:-1]
    inner |= (kinds[1:] != kinds[:-1]) & (points[:-1] != ord(" "))
    inner[:-1] |= white[:-2] & white[1:-1] & ~white[2:] & ~first[2:-1]  # the last white space before a word
    for mark in np.flatnonzero((points == ord("'")) & begins[:-1]).tolist():
        found = CONTRACTION(joined, mark)
        if found and not first[mark + 1:found.end()].any():
            begins[mark + 1:found.end()] = False
            begins[found.end()] = True
    starts = np.flatnonzero(begins)
    ends = np.zeros(len(points) + 1, np.int64)
    np.cumsum((points > 0x7F).view(np.uint8) + (points > 0x7FF) + (points > 0xFFFF) + np.uint8(1), out=ends[1:])
    words = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(ends[starts]), pa.py_buffer(joined.encode()))
    return words.dictionary_encode(), np.diff(np.searchsorted(starts, np.cumsum(sizes)), prepend=0)


def encode_words(tokenizer, words: pa.Array, line_break: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of all words, and where those of each word start and end."""
    # As lines of one text, words stay apart; only white space would join the line breaks.
    white = pc.utf8_is_space(words).to_numpy(zero_copy_only=False)
    lines, parts = words.filter(pa.array(~white)), [np.zeros(0, np.uint32)]
    for at in range(0, len(lines), WORDS):
        text = "\n".join(lines.slice(at, WORDS).to_pylist()) + "\n"
        parts.append(np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32))
    ids = np.concatenate(parts)
    starts, ends = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
    ends[~white] = breaks = np.flatnonzero(ids == line_break)
    starts[~white] = np.append(0, breaks + 1)[:-1]
    own = [tokenizer.encode([word], is_pretokenized=True, add_special_tokens=False).ids for word in words.filter(pa.array(white)).to_pylist()]
    ends[white] = len(ids) + np.cumsum([*map(len, own)])
    starts[white] = ends[white] - [*map(len, own)]
    return np.concatenate([ids, *(np.array(one, np.uint32) for one in own)]), starts, ends


@functools.lru_cache(maxsize=1)
def text_encoder(definition: str) -> Callable[[list[str]], Iterator[np.ndarray]]:
    """What gives the ids of whole texts, with strings of special tokens as ordinary text.

    A byte-level tokenizer without a normalizer never joins words, so each word that the texts have is
    encoded once. Any other tokenizer gets the texts as they are.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    parts = json.loads(definition)
    split = parts["pre_tokenizer"] or {}
    line_break = tokenizer.encode("\n", add_special_tokens=False).ids
    by_word = (split.get("type") == "ByteLevel" and not split["add_prefix_space"] and split.get("use_regex", True)
               and not (parts["normalizer"] or parts["truncation"] or parts["padding"])
               and all(token["special"] for token in parts["added_tokens"]) and len(line_break) == 1)

    def encode(texts: list[str]) -> Iterator[np.ndarray]:
        slices = [texts[at:at + TEXTS] for at in range(0, len(texts), TEXTS)]
        if not by_word:
            for some in slices:
                yield from (np.array(one.ids, np.uint32) for one in tokenizer.encode_batch(some, add_special_tokens=False))
            return
        split_texts = [split_words(some) for some in slices]
        words = pa.chunked_array([words for words, _ in split_texts], pa.dictionary(pa.int32(), pa.large_string())).unify_dictionaries()
        if not words.num_chunks:
            return
        ids, starts, ends = encode_words(tokenizer, words.chunk(0).dictionary, line_break[0])
        for places, (_, counts) in zip(words.chunks, split_texts):
            places = places.indices.to_numpy()
            sizes = (ends - starts)[places]
            until = np.cumsum(sizes)
            found = ids[np.repeat(starts[places] - until + sizes, sizes) + np.arange(sizes.sum())]
            yield from np.split(found, np.append(0, until)[np.cumsum(counts)[:-1]])
    return encode


def pack_file(doc_ids: list, counts: list[int], ids: np.ndarray) -> bytes:
    missing = np.array([pd.isna(i) for i in doc_ids], np.uint8)
    known = np.array([0 if gone else int(i) for i, gone in zip(doc_ids, missing)], "<i8")
    return b"".join([MAGIC, np.array([len(doc_ids)], "<u4").tobytes(), known.tobytes(), missing.tobytes(),
                     np.array(counts, "<u4").tobytes(), compress_ids(ids)])


def read_head(data: bytes) -> tuple[list, np.ndarray, int]:
    """Document ids, token counts and where the tokens begin; ``ValueError`` for a file that is cut off."""
    if not data.startswith(MAGIC) or not data.endswith(END):
        raise ValueError("not a whole token file")
    at = len(MAGIC) + 4
    n = int(np.frombuffer(data, "<u4", 1, len(MAGIC))[0])
    known, missing = np.frombuffer(data, "<i8", n, at), np.frombuffer(data, np.uint8, n, at + 8 * n)
    counts = np.frombuffer(data, "<u4", n, at + 9 * n).astype(np.int64)
    return [None if gone else i for i, gone in zip(known.tolist(), missing)], counts, at + 13 * n


def write_token_files(documents: DataFrame, path: str, tokenizer_path: str, end_id: int = END_OF_TEXT) -> None:
    """Tokenize every whole text and write the ids, each document followed by ``end_id``.

    NULL and empty texts are only the end id. Documents without an id come first; rows that
    repeat an id are all written. Strings of special tokens are ordinary text. Ids must be
    below 65,536.
    """
    definition = documents.sparkSession.sparkContext.broadcast(Path(tokenizer_path).read_text())

    def files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = text_encoder(definition.value)
        doc_ids, parts = [], []
        held = 0
        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"], encode([text or "" for text in batch["text"]])):
                doc_ids.append(doc_id)
                parts.append(np.append(ids, np.uint32(end_id)))
                held += len(parts[-1])
                if held >= FILE_TOKENS:
                    yield pd.DataFrame({"content": [pack_file(doc_ids, [*map(len, parts)], np.concatenate(parts))]})
                    doc_ids, parts, held = [], [], 0
        if parts:
            yield pd.DataFrame({"content": [pack_file(doc_ids, [*map(len, parts)], np.concatenate(parts))]})

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    write_binary_files(ordered.mapInPandas(files, "content binary"), path, END)


def _documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for files in batches:
        for path, content in files.itertuples(index=False):
            doc_ids, counts, at = read_head(content)
            ids = expand_ids(content[at:-len(END)])
            ends = np.cumsum(counts)
            yield pd.DataFrame({
                "path": path, "doc_id": pd.array(doc_ids, "Int64"), "start": ends - counts, "n_tokens": counts,
                "ids": [part.astype("<u4").tobytes() for part in np.split(ids, ends[:-1])]})


def _sizes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for files in batches:
        for path, content in files.itertuples(index=False):
            doc_ids, counts, _ = read_head(content)
            yield pd.DataFrame({"path": path, "first": pd.array(doc_ids[:1], "Int64"),
                                "last": pd.array(doc_ids[-1:], "Int64"), "n": counts.sum()})


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of each stored document.

    ``start`` counts the tokens of all documents before it, over all files in order;
    ``ids`` are little-endian unsigned 32-bit integers, with the end id.
    """
    contents = read_binary_files(spark, path)
    before = Window.orderBy("first", "last", "path").rowsBetween(Window.unboundedPreceding, -1)
    files = (contents.mapInPandas(_sizes, "path string, first long, last long, n long")  # one row for each file
             .select("path", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    stored = contents.mapInPandas(_documents, "path string, doc_id long, start long, n_tokens long, ids binary")
    return stored.join(F.broadcast(files), "path").select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids")
