"""Packing documents into training sequences of fixed length with little padding.

Harmonic packing: a piece of length ``capacity // k`` belongs to class k, and a
sequence of that class holds a fixed number of such pieces.  Documents may be
cut, so each is cut into pieces that have exactly the length of their class:
as many whole sequences as it fills, then the largest class length that fits,
and so on.  Every worker fills its own sequences, without any shuffle, and
holds one open sequence per class.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.token_ids import word_tokenizer

PIECE_SCHEMA = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                          ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
                          ("ids", pa.binary())])


def class_length(tokens: int, capacity: int) -> int:
    """The largest ``capacity // k`` that is at most ``tokens``."""
    return capacity // (capacity // (tokens + 1) + 1)


class HarmonicPacker:
    """Fills sequences from one stream of documents; sequence numbers count up from ``first_id``."""

    def __init__(self, capacity: int, first_id: int = 0):
        self.capacity, self.next_id = capacity, first_id
        self.open: dict[int, list[tuple]] = defaultdict(list)

    def _sequence(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, doc_tokens, ids in pieces:
            yield doc_id, start, len(ids) // 4, doc_tokens, self.next_id, offset, ids
            offset += len(ids) // 4
        self.next_id += 1

    def add(self, doc_id: int | None, ids: bytes) -> Iterator[tuple]:
        """Cut one document; yields the pieces of every sequence that it completes."""
        total, start = len(ids) // 4, 0
        while start < total:
            length = class_length(total - start, self.capacity)
            pieces = self.open[length]
            pieces.append((doc_id, start, total, ids[4 * start:4 * (start + length)]))
            if len(pieces) == self.capacity // length:
                yield from self._sequence(self.open.pop(length))
            start += length

    def close(self) -> Iterator[tuple]:
        """Lay what the open sequences hold end to end, cut at whole sequences and then at powers of two.

        A sequence whose length is a power of two needs no padding.
        """
        rest = [p for _, pieces in sorted(self.open.items(), reverse=True) for p in pieces]
        left = sum(len(ids) // 4 for *_, ids in rest)
        self.open.clear()
        while left:
            room = size = self.capacity if left >= self.capacity else 1 << (left.bit_length() - 1)
            pieces = []
            while room:
                doc_id, start, total, ids = rest.pop(0)
                pieces.append((doc_id, start, total, ids[:4 * room]))
                if len(ids) > 4 * room:
                    rest.insert(0, (doc_id, start + room, total, ids[4 * room:]))
                room -= len(pieces[-1][3]) // 4
            yield from self._sequence(pieces)
            left -= size


def pack(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 2048, spaced: bool = True) -> DataFrame:
    """Pack every document, its end id included, into sequences of at most ``capacity`` ids.

    Returns one row per piece: doc_id, start (ids of its document before it),
    length, doc_tokens, sequence_id, offset in the sequence and ids (binary,
    little-endian 32-bit).  A null or empty text is its end id alone; repeated
    rows are packed as often as they occur; other columns are ignored.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = HarmonicPacker(capacity, TaskContext.get().partitionId() << 32)
        end = np.array([end_id], "<u4").tobytes()
        batch_of = lambda rows: pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(zip(*rows), PIECE_SCHEMA)], schema=PIECE_SCHEMA)
        for batch in batches:
            for k in range(0, len(batch), 256):
                some = batch.slice(k, 256)
                ids = word_tokenizer(tokenizer, spaced).encode(some.column(1).to_pylist())
                rows = [r for i, x in zip(some.column(0).to_pylist(), ids) for r in packer.add(i, x + end)]
                if rows:
                    yield batch_of(rows)
        if rows := list(packer.close()):
            yield batch_of(rows)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        pieces, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")
