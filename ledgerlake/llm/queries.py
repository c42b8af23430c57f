"""One function per document job, each of (spark, folder of tables)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.decontaminate import find_benchmark
from ledgerlake.llm.exact_dedup import DigestIndex
from ledgerlake.llm.labelled import held_out
from ledgerlake.llm.line_dedup import LineRuns, drop_repeated_lines
from ledgerlake.llm.packing import pack
from ledgerlake.llm.quality import learn_quality, score_quality
from ledgerlake.llm.repeated_passages import drop_repeated_passages
from ledgerlake.llm.secret_scan import scan_secrets
from ledgerlake.llm.sharding import assign_shards
from ledgerlake.llm.simhash import near_duplicates
from ledgerlake.llm.token_store import read_documents, write_tokens
from ledgerlake.llm.toxicity import learn_toxicity, score_toxicity
from ledgerlake.session import scratch_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents: 4-word shingles, fingerprints at most 4 bits apart."""
    return near_duplicates(_table(spark, folder, "documents"), words=4, radius=4)


def secrets_found(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document: counts per pattern, a digest of the pattern spans, and all spans."""
    found = scan_secrets(_table(spark, folder, "documents").select("doc_id", "text"), "secrets")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("secrets", lambda s: s["kind"] != "guess")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"), F.sha2(joined(base), 256).alias("base_sha256"),
                        joined(F.col("secrets")).alias("spans"), count("guess").alias("n_guess"))


def _predictions(scored: DataFrame, out: Column, threshold: float) -> DataFrame:
    return scored.select("doc_id", out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each document is toxic; one fifth of the labels is held out."""
    docs, labels = _table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "labels")
    model = learn_toxicity(docs, labels.where(~held_out(F.col("doc_id"), 5, 0)))
    return _predictions(score_toxicity(docs, model, "score"), held_out(F.col("doc_id"), 5, 0), 0.5)


def repeated_lines_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that three or more of them share: line counts and a digest of what is left."""
    runs = LineRuns(spark, scratch_path(spark, "line-runs"))
    return drop_repeated_lines(_table(spark, folder, "documents"), runs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each document is good prose; one quarter of the labels is held out."""
    docs, labels = _table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "labels")
    model = learn_quality(docs, labels.where(~held_out(F.col("doc_id"), 4, 2)))
    return _predictions(score_quality(docs, model, "score"), held_out(F.col("doc_id"), 4, 2), 0.7)


def token_store_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a token store and read back where each lies, with a checksum of its ids."""
    path = scratch_path(spark, "tokens")
    write_tokens(_table(spark, folder, "documents"), path, _tokenizer("word_bpe_49k.json"), end_id=1)
    return read_documents(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens: one row per piece."""
    pieces = pack(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"), end_id=1, capacity=2048)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words lie in 13-word windows of benchmark items, and in which items."""
    found = find_benchmark(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "benchmark.n_words", "benchmark.n_hit",
                        F.size("benchmark.item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("benchmark.item_ids", ","), 256).alias("items_sha256"),
                        "benchmark.contaminated")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one that stays of all with its text, decided by a new digest index."""
    index = DigestIndex(spark, scratch_path(spark, "digest-index"))
    return index.add(_table(spark, folder, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def shard_slots(spark: SparkSession, folder: str) -> DataFrame:
    """A shuffled deal of all documents to 24 shards whose row counts differ by one at most."""
    return assign_shards(_table(spark, folder, "documents"), 24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def repeated_passages_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the bytes of any 100-byte string that starts earlier: counts and a digest of what is left."""
    return drop_repeated_passages(_table(spark, folder, "documents"), window=100).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
