"""Token ids stored so that any one of them can be read without decoding a block.

Ids are directly addressable codes.  Level 0 holds the low eight bits of every
id and a bitmap that marks the ids with more bits; level 1 holds the next eight
bits of those, and so on.  A directory of ranks, one entry for every 512 bits
of a bitmap, tells where a marked id continues on the next level.

A store is a Parquet folder of segments in document order.  Each segment holds
whole documents: their ids, their lengths and the codes.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.token_ids import word_tokenizer

CHUNK_BITS = 8
RANK_BITS = 512  # bits of a bitmap for each entry of its rank directory
SEGMENT_TOKENS = 1 << 18
SEGMENT_SCHEMA = ("part int, start_in_part long, n_tokens long, doc_ids array<long>, "
                  "doc_tokens array<long>, codes binary")


class AddressableIds:
    """Read-only access to encoded ids: ``codes[i]``, ``len(codes)`` and ``codes.all()``."""

    def __init__(self, data: bytes):
        self.size, levels = struct.unpack_from("<II", data)
        self.levels, at = [], 8
        for _ in range(levels):
            n, = struct.unpack_from("<I", data, at)
            sizes = (n, -(-n // RANK_BITS) * RANK_BITS // 8, -(-n // RANK_BITS) * 4)
            chunks, bitmap, ranks = (np.frombuffer(data, np.uint8, size, at + 4 + sum(sizes[:i]))
                                     for i, size in enumerate(sizes))
            self.levels.append((chunks, bitmap, ranks.view("<u4")))
            at += 4 + sum(sizes)

    @staticmethod
    def encode(ids: np.ndarray) -> bytes:
        rest, levels = np.asarray(ids, dtype=np.uint32), []
        size = len(rest)
        while len(rest):
            more = (rest >> CHUNK_BITS) > 0
            padded = np.zeros(-(-len(rest) // RANK_BITS) * RANK_BITS, dtype=bool)
            padded[:len(rest)] = more
            ones = padded.reshape(-1, RANK_BITS).sum(axis=1)
            levels.append(struct.pack("<I", len(rest)) + rest.astype(np.uint8).tobytes()
                          + np.packbits(padded, bitorder="little").tobytes()
                          + (np.cumsum(ones) - ones).astype("<u4").tobytes())
            rest = rest[more] >> CHUNK_BITS
        return struct.pack("<II", size, len(levels)) + b"".join(levels)

    def __len__(self) -> int:
        return self.size

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < self.size:
            raise IndexError(i)
        value = 0
        for level, (chunks, bitmap, ranks) in enumerate(self.levels):
            value |= int(chunks[i]) << (CHUNK_BITS * level)
            if not bitmap[i // 8] >> (i % 8) & 1:
                break
            block = i // RANK_BITS
            before = np.unpackbits(bitmap[block * RANK_BITS // 8:i // 8 + 1], bitorder="little")
            i = int(ranks[block]) + int(before[:i % RANK_BITS].sum())
        return value

    def all(self) -> np.ndarray:
        """Every id in order."""
        values = np.zeros(self.size, dtype=np.uint32)
        where = np.arange(self.size)
        for level, (chunks, bitmap, _) in enumerate(self.levels):
            values[where] |= chunks.astype(np.uint32) << np.uint32(CHUNK_BITS * level)
            where = where[np.unpackbits(bitmap, count=len(chunks), bitorder="little").astype(bool)]
        return values


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int, spaced: bool = False) -> None:
    """Encode every text, append ``end_id`` and write the ids to ``path`` in ascending doc_id order.

    A null or empty text is its end id alone.  Rows with a null id come first;
    repeated rows are written as often as they occur.
    """
    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4").tobytes()
        held: list[tuple[int, bytes]] = []
        size = 0

        def close() -> pa.RecordBatch:
            codes = AddressableIds.encode(np.frombuffer(b"".join(x for _, x in held), "<u4"))
            columns = [[part], [start], [size], [[i for i, _ in held]], [[len(x) // 4 for _, x in held]], [codes]]
            types = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)],
                ["part", "start_in_part", "n_tokens", "doc_ids", "doc_tokens", "codes"])

        for batch in batches:
            for k in range(0, len(batch), 256):
                some = batch.slice(k, 256)
                ids = word_tokenizer(tokenizer, spaced).encode(some.column(1).to_pylist())
                for doc_id, x in zip(some.column(0).to_pylist(), ids):
                    held.append((doc_id, x + end))
                    size += len(x) // 4 + 1
                    if size >= SEGMENT_TOKENS:
                        yield close()
                        start, size, held = start + size, 0, []
        if held:
            yield close()

    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(segments, SEGMENT_SCHEMA).write.parquet(path))


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """The stored segments with ``start``, the number of ids in all segments before each."""
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    starts, total = [], 0
    # One total for each writing task.
    for part, n in sorted(tuple(r) for r in segments.groupBy("part").agg(F.sum("n_tokens")).collect()):
        starts.append((part, total))
        total += n
    offsets = F.broadcast(spark.createDataFrame(starts or [(0, 0)], "part int, _before long"))
    return segments.join(offsets, "part").withColumn("start", F.col("_before") + F.col("start_in_part")).drop("_before")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Per stored document: doc_id, start (ids of all documents before it), n_tokens and ids (binary)."""
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                start, doc_ids, sizes, codes = (batch.column(c)[row] for c in range(4))
                sizes = np.array(sizes.as_py())
                ends = np.cumsum(sizes)
                ids = AddressableIds(codes.as_py()).all().astype("<u4").tobytes()
                yield pa.RecordBatch.from_arrays([
                    doc_ids.values, pa.array(start.as_py() + ends - sizes), pa.array(sizes),
                    pa.array([ids[4 * (e - n):4 * e] for n, e in zip(sizes, ends)], pa.binary()),
                ], ["doc_id", "start", "n_tokens", "ids"])

    return (read_segments(spark, path).select("start", "doc_ids", "doc_tokens", "codes")
            .mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary"))


def token_at(spark: SparkSession, path: str, position: int) -> int:
    """The id at a position of the whole store; reads one segment and decodes one id."""
    row = (read_segments(spark, path)
           .where((F.col("start") <= position) & (position < F.col("start") + F.col("n_tokens")))
           .select("start", "codes").first())
    if row is None:
        raise IndexError(position)
    return AddressableIds(bytes(row["codes"]))[position - row["start"]]
