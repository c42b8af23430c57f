"""Bounded samples of labelled documents for training classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.storage import stored


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that no model may learn from; false without an id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """At most ``max_rows`` labelled texts (doc_id, text, label), stored for repeated passes.

    The rows are picked by a hash of their id, so the sample is spread evenly
    and comes out the same each time.  It is small enough to broadcast.  Of
    documents with the same id, the first text in binary order is taken.
    """
    picked = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
              .groupBy(F.col("doc_id").alias("_id")).agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("_id"), "_id").limit(max_rows))
    found = docs.join(F.broadcast(picked), docs["doc_id"] == picked["_id"]).select(
        docs["doc_id"], F.coalesce(docs["text"].cast("string"), F.lit("")).alias("text"), picked["label"])
    return stored(found.groupBy("doc_id").agg(F.min("text").alias("text"), F.min("label").alias("label")), "training")
