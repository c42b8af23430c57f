"""Removing passages that occur earlier in the corpus, to the byte.

Suffixes are put into equal groups by a radix sort that goes from the most
significant digit on and stops at the threshold: two suffixes that agree that
far are a repeated window, whatever follows.  A group of one is never looked at
again.

The first digit is taken at synchronisation points.  Of all short grams in a
window, the one with the smallest hash is its point, so equal windows have the
same point at the same place.  One row for each run of windows with the same
point takes the place of some 30 suffixes.  Runs that are equal as a whole are
settled by this pass; those that share only their gram go on to the last pass,
which compares each of their windows in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.storage import stored

GRAM = 40  # bytes of the first digit; windows must be longer
CHUNK = 1 << 19  # bytes that are hashed at a time
POSITION_BITS = np.uint64(21)  # enough for two chunks
BASE = 0x9E3779B97F4A7C15  # any odd number has an inverse modulo 2^64
PLACE = ["doc_id", "mark", "begin"]
RUN_TYPE = ("gram long, salt long, digest long, doc_id long, mark long, begin long, span int, later boolean, "
            "shared boolean")
WINDOW_TYPE = "digest binary, salt long, doc_id long, mark long, begin long, span int, later boolean"


def _powers(base: int) -> np.ndarray:
    powers = np.full(1 << int(POSITION_BITS), base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


class SyncPoints:
    """Splits the windows of texts into runs that share a synchronisation point."""

    def __init__(self, window: int, gram: int = GRAM):
        self.window, self.gram = window, min(gram, window)
        self.up, self.down = _powers(BASE), _powers(pow(BASE, -1, 1 << 64))
        self.letters = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)

    def runs(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """For texts laid end to end: text number, first window, number of windows and gram of every run."""
        low, n = (np.uint64(1) << POSITION_BITS) - np.uint64(1), len(data)
        if n < self.window:
            return (np.empty(0, np.int64),) * 4
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(self.letters[data] * self.up[:n], out=sums[1:])
        grams = (sums[self.gram:] - sums[:-self.gram]) * self.down[:n - self.gram + 1]
        grams ^= grams >> np.uint64(29)
        grams *= np.uint64(0xBF58476D1CE4E5B9)
        # The smallest hash of each window, with its place in the low bits; the range of the minimum doubles.
        least, width, count = (grams & ~low) | np.arange(len(grams), dtype=np.uint64), 1, self.window - self.gram + 1
        while 2 * width <= count:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        windows = n - self.window + 1
        point = np.minimum(least[:windows], least[count - width:count - width + windows]) & low
        text = np.searchsorted(ends, np.arange(windows), side="right")
        inside = np.arange(windows) + self.window <= ends[text]
        first = np.flatnonzero(np.concatenate([[True], (point[1:] != point[:-1]) | (text[1:] != text[:-1])
                                               | (inside[1:] != inside[:-1])]))
        span = np.diff(np.append(first, windows))
        first, span = first[inside[first]], span[inside[first]]
        return text[first], first, span, grams[point[first].astype(np.int64)].view(np.int64)


class EarliestPlaces:
    """The earliest place where this worker saw each digest; starts anew when it holds ``size`` of them.

    A digest that is common everywhere is sent on a few times by each worker
    instead of once for every copy.
    """

    def __init__(self, size: int = 400_000):
        self.size, self.seen = size, {}

    def later(self, digest: object, place: tuple) -> bool:
        """Whether an equal digest was seen at an earlier place."""
        first = self.seen.get(digest)
        if first is not None and first < place:
            return True
        if len(self.seen) >= self.size:
            self.seen.clear()
        self.seen[digest] = place
        return False


def _pieces(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[list[tuple]]:
    """Groups of (doc_id, mark, offset, bytes) of about a chunk; longer texts are cut, no window is lost."""
    held, size = [], 0
    for batch in batches:
        for doc_id, mark, text in zip(*(batch.column(c) for c in range(3))):
            text = text.as_py()
            for at in range(0, max(1, len(text) - window + 1), CHUNK):
                piece = text[at:at + CHUNK + window - 1]
                held.append((doc_id.as_py(), mark.as_py(), at, piece))
                size += len(piece)
                if size >= CHUNK:
                    yield held
                    held, size = [], 0
    if held:
        yield held


def _joined(rows: list[list], row: list, at: int) -> bool:
    """Lengthen the last row if it is a later copy as well and ends where this one begins.

    ``at`` is the column of the document's id; its mark, the first window, the
    number of windows and ``later`` follow.
    """
    if not rows or not rows[-1][at + 4]:
        return False
    doc_id, mark, begin, span = rows[-1][at:at + 4]
    if [doc_id, mark, begin + span] != row[at:at + 3]:
        return False
    rows[-1][at + 3] += row[at + 3]
    return True


def _run_finder(window: int):
    import xxhash

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        points, places, contexts = SyncPoints(window), EarliestPlaces(), {}
        digest_of = xxhash.xxh3_64_intdigest
        for pieces in _pieces(batches, window):
            data = b"".join(p[3] for p in pieces)
            ends = np.cumsum([len(p[3]) for p in pieces])
            starts = (ends - [len(p[3]) for p in pieces]).tolist()
            rows = []
            view = memoryview(data)
            for text, first, span, gram in zip(*(x.tolist() for x in points.runs(np.frombuffer(data, np.uint8), ends))):
                doc_id, mark, offset, _ = pieces[text]
                digest = digest_of(view[first:first + span + window - 1]) - (1 << 63)
                begin = offset + first - starts[text]
                later = places.later((gram, digest), (doc_id, mark, begin))
                # Two different runs from each worker are enough to tell all others that the gram is shared.
                known = contexts.setdefault(gram, digest)
                shared = known is None
                if not later and not shared and known != digest:
                    contexts[gram] = None
                salt = begin ^ mark if later or shared else 0
                row = [gram, salt, digest, doc_id, mark, begin, span, later, shared]
                if not (later and _joined(rows, row, at=3)):
                    rows.append(row)
            if len(contexts) > places.size:
                contexts.clear()
            if rows:
                types = [pa.int64()] * 6 + [pa.int32(), pa.bool_(), pa.bool_()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                                 [c.split()[0] for c in RUN_TYPE.split(", ")])
    return find


def _window_finder(window: int):
    import xxhash

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = EarliestPlaces()
        types = [pa.binary()] + [pa.int64()] * 4 + [pa.int32(), pa.bool_()]
        names = [c.split()[0] for c in WINDOW_TYPE.split(", ")]
        for batch in batches:
            rows = []
            for doc_id, mark, text, runs in zip(*(batch.column(c) for c in range(4))):
                doc_id, mark, view = doc_id.as_py(), mark.as_py(), memoryview(text.as_py())
                for run in runs.as_py():
                    for begin in range(run["begin"], run["begin"] + run["span"]):
                        digest = xxhash.xxh3_128_digest(view[begin:begin + window])
                        later = places.later(digest, (doc_id, mark, begin))
                        row = [digest, begin ^ mark if later else 0, doc_id, mark, begin, 1, later]
                        if not (later and _joined(rows, row, at=2)):
                            rows.append(row)
                if len(rows) > 100_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
    return find


def _cutter(window: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, runs in zip(batch.column("_text"), batch.column("_runs")):
                text, kept, at, removed, spans = text.as_py(), [], 0, 0, 0
                for begin, span in sorted((r["begin"], r["span"]) for r in runs.as_py() or []):
                    end = begin + span + window - 1
                    if begin > at or not spans:
                        kept.append(text[at:begin])
                        spans += 1
                        at = begin
                    removed += max(0, end - at)
                    at = max(at, end)
                kept.append(text[at:])
                rows.append((b"".join(kept), len(text), removed, spans))
            found = pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), [pa.binary()] + [pa.int64()] * 3)],
                ["kept", "n_bytes", "n_removed", "n_spans"]) if rows else None
            if found:
                yield pa.RecordBatch.from_arrays([batch.column("_id"), *found.columns], ["doc_id", *found.schema.names])
    return cut


def _is_later(equal: list[str]) -> Column:
    """Whether an earlier place holds the same; rows of one place are one and the same text."""
    return F.col("later") | (F.rank().over(Window.partitionBy(*equal).orderBy(*PLACE)) > 1)


def _by_text(runs: DataFrame) -> DataFrame:
    return (runs.groupBy(F.col("doc_id").alias("_doc"), F.col("mark").alias("_mark"))
            .agg(F.collect_list(F.struct("begin", "span")).alias("_runs")))


def repeated_runs(texts: DataFrame, window: int) -> DataFrame:
    """Runs of windows that occur earlier: doc_id, mark, begin (first window) and span (windows).

    ``texts`` has doc_id, mark and text (binary), all without nulls.
    """
    runs = texts.mapInArrow(_run_finder(window), RUN_TYPE).repartition("gram", "salt")
    group = Window.partitionBy("gram", "salt")
    first_pass = stored(
        runs.withColumn("later", _is_later(["gram", "salt", "digest"]))
        .withColumn("shared", F.col("shared") | (F.min("digest").over(group) != F.max("digest").over(group)))
        .where("later OR shared").select(*PLACE, "span", "later"), "shared-suffixes")
    open_runs = stored(_by_text(first_pass.where("NOT later")), "open-suffixes")
    windows = (texts.join(open_runs, (F.col("doc_id") == F.col("_doc")) & (F.col("mark") == F.col("_mark")))
               .select("doc_id", "mark", "text", "_runs").mapInArrow(_window_finder(window), WINDOW_TYPE)
               .repartition("digest", "salt").withColumn("later", _is_later(["digest", "salt"])).where("later"))
    return first_pass.where("later").select(*PLACE, "span").unionByName(windows.select(*PLACE, "span"))


def drop_repeated_passages(docs: DataFrame, window: int = 100) -> DataFrame:
    """Remove every byte covered by a ``window``-byte string that also starts earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id``, or further ahead in
    the same document.  Strings are judged on the whole input, overlaps count,
    and none reaches across documents.  Texts are taken as UTF-8; a cut may go
    through a character, so ``kept`` is binary.

    Returns doc_id, kept, n_bytes (before), n_removed and n_spans (removed
    stretches) for every row.  A null text is empty; rows without an id come
    before all others; rows that share an id are ordered by a hash of their
    text; repeated rows, equal in id and text, are one document and share its
    result.  Other columns are ignored.
    """
    text = F.coalesce(docs["text"].cast("string"), F.lit(""))
    doc_id = docs["doc_id"].cast("long")
    texts = docs.select(doc_id.alias("_id"), F.coalesce(doc_id, F.lit(-(1 << 63))).alias("doc_id"),
                        F.xxhash64(text).alias("mark"), text.cast("binary").alias("text"))
    repeated = stored(_by_text(repeated_runs(texts.select("doc_id", "mark", "text").where(
        F.octet_length("text") >= window), window)), "repeated-passages")
    return (texts.join(repeated, (F.col("doc_id") == F.col("_doc")) & (F.col("mark") == F.col("_mark")), "left")
            .select("_id", F.col("text").alias("_text"), "_runs")
            .mapInArrow(_cutter(window), "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"))
