"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest, with one row per
distinct text.  A batch is reduced to one row per digest first, so a text
copied across a third of the rows costs one small row per task.  The digests
that the index lacks are found by an anti-join that never shuffles the index,
and are appended to it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.storage import free_name, lower_ascii, stored


class DigestIndex:
    """Digests of every text kept so far, with the document that was kept.

    ``path`` is a folder on shared storage.  Open it again in a later session
    with the same ``buckets`` to go on where the last one ended.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark, self.path, self.buckets = spark, path, buckets
        self.table = f"digest_index_{uuid.uuid4().hex[:12]}"
        location = path.replace("'", "\\'")
        spark.sql(f"""CREATE TABLE {self.table} (digest BINARY, keep_id BIGINT, batch STRING)
                      USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS
                      LOCATION '{location}'""")

    def entries(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, docs: DataFrame, batch: str = "first") -> DataFrame:
        """Decide on every row of a batch and add its new texts to the index.

        Texts are equal when identical after lower-casing A-Z; null counts as
        empty.  A text that an earlier batch holds is dropped from this one.
        Of equal texts within the batch, the row with the largest ``doc_id``
        stays (a null id only if there is no other); repeated rows with the
        same id and text share their decision.

        Returns doc_id, digest, keep_id, group_size (equal rows in the batch)
        and kept.  Adding a batch again under its name, say after a crash,
        gives the same decisions and appends nothing twice.
        """
        rows = stored(docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.unhex(F.sha2(lower_ascii(docs["text"]), 256)).alias("digest")), "digests")
        groups = rows.groupBy("digest").agg(F.max("doc_id").alias("last_id"), F.count("*").alias("group_size"))
        new = groups.join(self.entries(), "digest", "left_anti")
        (new.select("digest", F.col("last_id").alias("keep_id"), F.lit(batch).alias("batch"))
         .repartition(self.buckets, "digest").write.insertInto(self.table))
        # Stored, so that the join below sees two plain inputs and can split a hot digest.
        resolved = stored(groups.join(self.entries(), "digest").select(
            "digest", "keep_id", "group_size", (F.col("batch") == batch).alias("own")), "digest-groups")
        return rows.join(resolved, "digest").select(
            "doc_id", "digest", "keep_id", "group_size",
            (F.col("own") & F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"))


def drop_copies(docs: DataFrame, index: DigestIndex, batch: str = "first") -> DataFrame:
    """The rows of ``docs`` whose text the index keeps, with all their columns, one row per text."""
    decisions = stored(index.add(docs, batch), "decisions")
    dropped = stored(decisions.where(~F.col("kept")).select(
        F.col("doc_id").alias("_dropped"), F.col("digest").alias("_digest")).distinct(), "copies")
    own = free_name(docs, "_own")
    left = docs.withColumn(own, F.unhex(F.sha2(lower_ascii(docs["text"]), 256)))
    left = left.join(dropped, left["doc_id"].eqNullSafe(dropped["_dropped"]) & (left[own] == dropped["_digest"]), "left_anti")
    repeated = decisions.where("kept").groupBy("digest").count().where("count > 1")
    if not repeated.isEmpty():  # rows that agree in id and text; only then is a shuffle of texts needed
        left = left.dropDuplicates([own])
    return left.drop(own)
