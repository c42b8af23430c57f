"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes what the one before kept, stored as Parquet in between, so
that a lost executor costs no more than the stage at hand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.llm.decontaminate import drop_contaminated
from ledgerlake.llm.exact_dedup import DigestIndex, drop_copies
from ledgerlake.llm.packing import pack
from ledgerlake.llm.simhash import drop_near_duplicates
from ledgerlake.llm.storage import stored
from ledgerlake.llm.toxicity import drop_toxic, learn_toxicity
from ledgerlake.session import scratch_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a lexicon learned from the labels marks as toxic."""
    return drop_toxic(docs, learn_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_copies(docs, DigestIndex(spark, scratch_path(spark, "digest-index")))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs, words=4, radius=4)


def remove_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark questions or answers."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack the rest into sequences of 2048 ids: one row per piece, its ids included."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=1, capacity=2048)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact dedup", remove_copies),
    ("near-dedup", remove_near_copies),
    ("decontamination", remove_benchmark),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
