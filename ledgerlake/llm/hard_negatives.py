"""Hard negatives: rows of another label that score nearly as high as a true match.

Vectors are packed into the pages of an R-tree by sort-tile-recursion: rows are
cut into slabs along one coordinate, each slab along the next, until a slab
fits a page.  A page's bounding box gives an interval for each coordinate, hence
one for the inner product of any of its rows with a query.  A search takes
boxes from a queue, the highest possible score first.  It skips boxes that lie
outside all wanted score ranges, and ends once no box can beat the worst row kept.

The tree is spread over the cluster: each task searches its own pages for a block
of queries, and the best rows of all tasks are merged.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.storage import stored
from ledgerlake.session import scratch_path

PAGE_TYPE = "ids binary, labels binary, width int, components binary"
EXACT = 1 << 53  # sums of doubles below this are exact
LONG = (1 << 63) - 1
FANOUT = 16  # boxes under a box of the next level


def tiles(rows: np.ndarray, size: int, axis: int = 0) -> Iterator[np.ndarray]:
    """Row numbers of the pages that sort-tile-recursion makes of ``rows``."""
    def cut(chosen: np.ndarray, axis: int) -> Iterator[np.ndarray]:
        pages = -(-len(chosen) // size)
        if pages <= 1 or axis == rows.shape[1]:
            yield from (chosen[i:i + size] for i in range(0, len(chosen), size))
            return
        slabs = int(np.ceil(pages ** (1 / (rows.shape[1] - axis))))
        step = -(-pages // slabs) * size
        chosen = chosen[np.argsort(rows[chosen, axis], kind="stable")]
        for i in range(0, len(chosen), step):
            yield from cut(chosen[i:i + step], axis + 1)
    yield from cut(np.arange(len(rows)), axis)


def scores_of(rows: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact inner products; beyond 64 bits they stay at the largest long."""
    width = min(rows.shape[1], len(query))  # a shorter vector goes on with zeros
    rows, query = rows[:, :width], query[:width]
    if len(rows) == 0 or np.abs(rows).max(axis=0, initial=0) @ np.abs(query) < EXACT:
        return (rows @ query).astype(np.int64)
    whole = [int(x) for x in query]
    return np.array([max(-LONG, min(LONG, sum(int(a) * b for a, b in zip(row, whole)))) for row in rows], np.int64)


class PackedTree:
    """An R-tree over pages (ids, labels, components), which lie in the order of their tiles."""

    def __init__(self, pages: list[tuple[np.ndarray, np.ndarray, np.ndarray]]):
        self.pages = pages
        width = max((c.shape[1] for *_, c in pages), default=0)
        box = lambda rows, end: np.pad(end(rows, axis=0), (0, width - rows.shape[1]))
        low = np.array([box(c, np.min) for *_, c in pages]).reshape(len(pages), width)
        high = np.array([box(c, np.max) for *_, c in pages]).reshape(len(pages), width)
        self.levels = [(low, high)]
        while len(low) > 1:
            at = np.arange(0, len(low), FANOUT)
            low, high = np.minimum.reduceat(low, at), np.maximum.reduceat(high, at)
            self.levels.append((low, high))

    def _bounds(self, level: int, first: int, last: int, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        low, high = (b[first:last, :len(query)] for b in self.levels[level])
        query = query[:low.shape[1]]
        a, b = low * query, high * query
        lower, upper = np.minimum(a, b).sum(axis=1), np.maximum(a, b).sum(axis=1)
        slack = 1e-9 * np.maximum(np.abs(a), np.abs(b)).sum(axis=1)  # rounding; below 1 for all but huge vectors
        return lower - slack, upper + slack

    def search(self, query: np.ndarray, label: int, same: bool, own_id: int,
               ranges: list[tuple[int, int]], k: int) -> list[list[tuple[int, int]]]:
        """For each score range, its ``k`` best rows (score, id) of the same or of any other label."""
        best: list[list[tuple[int, int]]] = [[] for _ in ranges]
        cuts = [low for low, _ in ranges]
        top = max((high for _, high in ranges), default=-LONG)
        queue = [(-np.inf, len(self.levels) - 1, 0)] if self.pages and ranges else []
        while queue and -queue[0][0] >= min(cuts):
            _, level, at = heapq.heappop(queue)
            if level == 0:
                ids, labels, rows = self.pages[at]
                fits = (labels == label) & (ids != own_id) if same else labels != label
                scores = scores_of(rows, query)
                for r, (low, high) in enumerate(ranges):
                    chosen = np.flatnonzero(fits & (scores >= cuts[r]) & (scores <= high))
                    if len(chosen):
                        chosen = chosen[np.lexsort((ids[chosen], -scores[chosen]))[:k]]
                        best[r] = sorted(best[r] + list(zip(scores[chosen].tolist(), ids[chosen].tolist())),
                                         key=lambda x: (-x[0], x[1]))[:k]
                        if len(best[r]) == k:
                            cuts[r] = best[r][-1][0]
                continue
            first, last = at * FANOUT, min((at + 1) * FANOUT, len(self.levels[level - 1][0]))
            for i, lower, upper in zip(range(first, last), *self._bounds(level - 1, first, last, query)):
                if upper >= min(cuts) and lower <= top:
                    heapq.heappush(queue, (-upper, level - 1, i))
        return best


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    types = {"binary": pa.binary(), "int": pa.int32(), "long": pa.int64()}
    fields = [c.split() for c in schema.split(", ")]
    return pa.RecordBatch.from_arrays(
        [pa.array([r[i] for r in rows], types[t]) for i, (_, t) in enumerate(fields)], [n for n, _ in fields])


def pack_pages(vectors: DataFrame, scale: int, page_rows: int) -> DataFrame:
    """Store rows (vec_id, label, vector) as pages of ``floor(scale * component)``."""
    def pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, labels = (batch.column(c).to_numpy(zero_copy_only=False) for c in (0, 1))
            lists = batch.column(2).to_pylist()
            rows = np.zeros((len(lists), max(map(len, lists), default=0)))
            for i, x in enumerate(lists):
                rows[i, :len(x)] = x
            rows = np.floor(scale * rows)
            yield _batch([(ids[t].astype("<i8").tobytes(), labels[t].astype("<i8").tobytes(), rows.shape[1],
                           rows[t].astype("<f8").tobytes()) for t in tiles(rows, page_rows)], PAGE_TYPE)

    # The first coordinate deals rows to tasks; the id splits rows that agree in it.
    return stored(vectors.repartitionByRange(F.get("vector", F.lit(0)), "vec_id").mapInArrow(pages, PAGE_TYPE), "pages")


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[PackedTree]:
    for batch in batches:
        yield PackedTree([
            (np.frombuffer(ids, "<i8"), np.frombuffer(labels, "<i8"),
             np.frombuffer(components, "<f8").reshape(len(ids) // 8, width))
            for ids, labels, width, components in zip(*(batch.column(c).to_pylist() for c in range(4)))])


def _search(pages: DataFrame, queries: list[tuple], same: bool, k: int) -> DataFrame:
    """The best rows of each task for queries (id, label, vector, ranges): anchor_id, part (range), vec_id, score."""
    shared = pages.sparkSession.sparkContext.broadcast(queries)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tree in _trees(batches):
            rows = [(anchor, part, vec_id, score) for anchor, label, vector, ranges in shared.value
                    for part, best in enumerate(tree.search(vector, label, same, anchor, ranges, k))
                    for score, vec_id in best]
            yield _batch(rows, "anchor_id long, part int, vec_id long, score long")

    best = Window.partitionBy("anchor_id", "part").orderBy(F.desc("score"), "vec_id")
    return (pages.mapInArrow(find, "anchor_id long, part int, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k))


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """Rows with an id, a label and a vector of finite components; of rows that share an id, the greatest."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    vector = embeddings["embedding"].cast("array<double>")
    rows = embeddings.select(embeddings["vec_id"].cast("long").alias("vec_id"), embeddings["label"].cast("long").alias("label"),
                             vector.alias("vector")).where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(F.forall("vector", finite), F.lit(False)))
    return (rows.groupBy("vec_id").agg(F.max(F.struct("label", "vector")).alias("_row"))
            .select("vec_id", "_row.label", "_row.vector"))


def mine_hard_negatives(embeddings: DataFrame, anchor_every: int = 100, positives: int = 5, negatives: int = 5,
                        least_percent: int = 80, scale: int = 256, page_rows: int = 512,
                        block: int = 4096) -> DataFrame:
    """For every anchor and each of its positives, the other-label rows that score just below the positive.

    ``embeddings`` has vec_id, embedding and label.  Anchors are the rows whose
    id ``anchor_every`` divides.  A score is the inner product with the anchor,
    of components ``floor(scale * x)``; ties go to the smaller id.  The anchor's
    best ``positives`` rows of its own label are its positives.  For each, up to
    ``negatives`` rows are returned that score at most as high, and at least
    ``least_percent`` per cent of it.

    Rows without an id, label or vector, and vectors with a null or non-finite
    component, take no part.  Of rows that share an id, the one with the greatest
    label and vector counts.  A shorter vector goes on with zeros.

    Anchors are searched in blocks of ``block``, the only rows that pass through
    the driver, each against all rows.
    """
    spark = embeddings.sparkSession
    vectors = stored(usable_vectors(embeddings), "vectors")
    pages = pack_pages(vectors, scale, page_rows)
    anchors = vectors.where(F.col("vec_id") % anchor_every == 0).toLocalIterator()
    out, schema = scratch_path(spark, "hard-negatives"), (
        "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    spark.createDataFrame([], schema).write.parquet(out)
    while some := [(r["vec_id"], r["label"], np.floor(scale * np.array(r["vector"], float))) for r in islice(anchors, block)]:
        found = _search(pages, [(*a, [(-LONG, LONG)]) for a in some], True, positives).collect()
        near: dict[int, list[tuple[int, int]]] = {}
        for r in sorted(found, key=lambda r: r["rank"]):
            near.setdefault(r["anchor_id"], []).append((r["vec_id"], r["score"]))
        ranges = lambda a: [(-(-least_percent * s // 100), s) for _, s in near.get(a, [])]
        listed = spark.createDataFrame([(a, part, vec_id, score) for a, rows in near.items()
                                        for part, (vec_id, score) in enumerate(rows)],
                                       "anchor_id long, part int, positive_id long, positive_score long")
        (_search(pages, [(*a, ranges(a[0])) for a in some], False, negatives).join(F.broadcast(listed), ["anchor_id", "part"])
         .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                 F.col("score").alias("negative_score")).write.mode("append").parquet(out))
    return spark.read.schema(schema).parquet(out)
