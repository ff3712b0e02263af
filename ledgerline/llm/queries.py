"""One job per operator over a folder of tables: ``documents``, ``pages``, ``benchmark``, ``labels``.

Each takes ``(spark, data_dir)`` and returns one row per document or page of the whole
table, with digests of what the operator returns where texts would be too long to list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (
    bpe, decontamination, lexical_search, licenses, lines, near_duplicates, personal_data, quality, repeats, toxicity, warc)
from ledgerline.llm import token_files as writer
from ledgerline.session import work_dir
from ledgerline.sources.files import load_table


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items, and of which items."""
    found = decontamination.find_contamination(load_table(spark, data_dir, "documents"),
                                               load_table(spark, data_dir, "benchmark"))
    listed = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(listed, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence names and notices in each document."""
    return licenses.scan_licenses(load_table(spark, data_dir, "documents"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages written to WARC archives and read back, each with its verified payload digest."""
    path = work_dir(spark, "archives")
    warc.write_archives(load_table(spark, data_dir, "pages"), path)
    return warc.read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type",
                                                  "refers_to")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts of each document and whether it is kept."""
    judged = quality.judge_quality(load_table(spark, data_dir, "documents"))
    return judged.select("doc_id", "quality.*")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document; a third of the ids is held out of the fit."""
    documents = load_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.fit_toxicity(documents, load_table(spark, data_dir, "labels").where(~held_out))
    score = F.col("toxicity.score")
    return toxicity.score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), score.alias("score"), (score >= 0.7).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without passages that the corpus repeats, as a digest of what is left."""
    cleaned = repeats.remove_repeats(load_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents encoded with a byte-level BPE vocabulary and decoded again, as digests."""
    encoded = bpe.encode_documents(load_table(spark, data_dir, "documents"), bpe.vocabulary_file(), decoded=True)
    return encoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines of each document came before, and a digest of the text without them."""
    cleaned = lines.drop_repeated_lines(load_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "lines.n_lines", "lines.n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, named by its smallest id."""
    return near_duplicates.group_near_duplicates(load_table(spark, data_dir, "documents")).select("doc_id", "group_id")


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents tokenized into compressed files and read back: where each starts, and a checksum of its ids."""
    path = work_dir(spark, "tokens")
    writer.write_token_files(load_table(spark, data_dir, "documents"), path, writer.tokenizer_file())
    return writer.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds e-mail and IP addresses, card and phone numbers and other personal data."""
    found = personal_data.find_personal_data(load_table(spark, data_dir, "documents"))
    certain = ("email", "ip", "card", "phone")  # reported by their form alone
    spans = lambda *kinds: F.filter("personal_data", lambda span: span["kind"].isin(*kinds))
    listed = personal_data.span_list(spans(*certain))
    counts = [F.size(spans(kind)).cast("long").alias(f"n_{kind}") for kind in certain]
    return found.select("doc_id", *counts, F.sha2(listed, 256).alias("base_sha256"),
                        personal_data.span_list(F.col("personal_data")).alias("spans"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.rank_documents(load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "benchmark"))
