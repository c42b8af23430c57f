"""A reproducible shuffle into shards that anyone can compute.

A keyed Feistel network permutes the row numbers 0..n-1; numbers that land
beyond n walk the cycle until they are back in range.  The permuted number
gives the shard and the slot in it, so neither needs a lookup table, and the
inverse finds the row at any place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.storage import with_row_numbers

ROUNDS = 6


def _mix(x: np.ndarray, key: int) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half of the output bits."""
    x = (x + np.uint64(key)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


class RowPermutation:
    """A bijection of 0..n-1 onto itself, fixed by ``seed``."""

    def __init__(self, n: int, seed: int = 0):
        self.n = n
        self.half = max(1, (max(1, n - 1).bit_length() + 1) // 2)
        self.keys = [int(k) for k in np.random.default_rng(seed).integers(1, 2**62, ROUNDS)]

    def _pass(self, x: np.ndarray, keys: list[int]) -> np.ndarray:
        half, mask = np.uint64(self.half), np.uint64((1 << self.half) - 1)
        left, right = x >> half, x & mask
        for key in keys:
            left, right = right, left ^ (_mix(right, key) & mask)
        # Swapped at the end, so that the same pass with reversed keys undoes it.
        return (right << half) | left

    def _walk(self, rows, keys: list[int]) -> np.ndarray:
        x = self._pass(np.asarray(rows, dtype=np.uint64), keys)
        while (out := x >= np.uint64(self.n)).any():
            x[out] = self._pass(x[out], keys)
        return x.astype(np.int64)

    def place(self, rows) -> np.ndarray:
        """The shuffled position of each row number."""
        return self._walk(rows, self.keys)

    def row_at(self, positions) -> np.ndarray:
        """The row number at each shuffled position."""
        return self._walk(positions, self.keys[::-1])


def assign_shards(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Deal every document to a shard and a slot; shard sizes differ by one row at most.

    Returns doc_id, size (UTF-8 bytes of the text plus 8), text_crc32, row
    (the document's number in doc_id order), shard and slot.  A null text has
    no bytes.  Rows with equal ids are ordered by size and checksum, so that
    the result depends on the rows alone and not on how files were split.
    Other columns are ignored; an empty table gives no rows.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                         (F.octet_length(text) + 8).cast("long").alias("size"),
                         F.crc32(text.cast("binary")).alias("text_crc32"))
    rows = with_row_numbers(narrow, ["doc_id", "size", "text_crc32"])
    permutation = RowPermutation(rows.count(), seed)

    @F.pandas_udf("long")
    def place(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(permutation.place(batch.to_numpy()))

    return (rows.withColumn("_place", place("row"))
            .withColumn("shard", (F.col("_place") % shards).cast("int"))
            .withColumn("slot", F.floor(F.col("_place") / shards).cast("long")).drop("_place"))
