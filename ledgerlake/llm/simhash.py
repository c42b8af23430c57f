"""Near-duplicates by SimHash, with every close pair guaranteed to be found.

Covering locality-sensitive hashing: each of the 64 bit positions gets a
non-zero code of ``radius + 1`` bits, and table v keeps the positions whose
code has an odd number of bits in common with v.  The codes of up to
``radius`` differing positions can't span all codes, so some v is even with
each of them: in that table the two fingerprints look the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ledgerlake.llm.components import connected_components
from ledgerlake.llm.storage import stored

BITS = 64
# For each value of a byte, its eight bits from the lowest up.
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
SEED = 42


def fingerprint(text: str | None, words: int) -> int:
    """SimHash of the shingles of ``words`` words, as an unsigned number.

    A-Z are lower-cased and words are split at ASCII white space.  A bit is
    set if it is set in more than half of the shingles' hashes.  A shorter
    text is one shingle; a text without words has fingerprint 0.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    shingles = map(b" ".join, zip(*(found[i:] for i in range(words)))) if len(found) >= words else [b" ".join(found)]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), dtype=np.uint64)
    places = hashes.astype("<u8").view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256, dtype=np.int64)
    counts = np.bincount(places.ravel(), minlength=2048).reshape(8, 256) @ BYTE_BITS
    bits = np.packbits(2 * counts.ravel() > len(hashes), bitorder="little")
    return int(bits.view("<u8")[0])


def covering_masks(radius: int) -> list[int]:
    """One bit mask per table; any two numbers within ``radius`` bits agree under at least one."""
    codes = [1 + i % (2 ** (radius + 1) - 1) for i in range(BITS)]
    return [sum(((code & v).bit_count() & 1) << i for i, code in enumerate(codes))
            for v in range(1, 2 ** (radius + 1))]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def spanning_links(values: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
    """Links that connect what is connected among ``values``: a position and the new ones it reaches.

    Every value is compared only with those not reached yet, so a dense group
    takes a few passes, and no more links come out than there are values.
    """
    left = np.arange(len(values))
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = np.bitwise_count(values[left] ^ values[at]) <= radius
            if near.any():
                yield at, left[near]
                queue.extend(left[near])
                left = left[~near]


def _links_in_groups(radius: int):
    """Reads rows sorted by group; yields links between the ids in each group."""
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = [batch.column(i).to_numpy() for i in range(4)]
            if held is not None:
                rows = [np.concatenate(x) for x in zip(held, rows)]
            held, ready = _last_group(rows)
            yield from _linked(ready, radius)
        if held is not None:
            yield from _linked(held, radius)

    return links


def _starts(rows: list[np.ndarray]) -> np.ndarray:
    table, masked, split, _ = rows[0], rows[1], rows[2], rows[3]
    return np.flatnonzero(np.concatenate([[True], (table[1:] != table[:-1]) | (masked[1:] != masked[:-1])
                                          | (split[1:] != split[:-1])]))


def _last_group(rows):
    at = _starts(rows)[-1] if len(rows[0]) else 0
    return [x[at:] for x in rows], [x[:at] for x in rows]


def _linked(rows, radius: int) -> Iterator[pa.RecordBatch]:
    if len(rows[0]) < 2:
        return
    starts = _starts(rows)
    sizes = np.diff(np.append(starts, len(rows[0])))
    values = rows[3].view(np.uint64)
    pairs = starts[sizes == 2]
    pairs = pairs[np.bitwise_count(values[pairs] ^ values[pairs + 1]) <= radius]
    a, b = [values[pairs]], [values[pairs + 1]]
    for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
        group = values[start:start + size]
        for at, near in spanning_links(group, radius):
            a.append(np.full(len(near), group[at]))
            b.append(group[near])
    a, b = np.concatenate(a), np.concatenate(b)
    if len(a):
        yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])


def close_fingerprints(fingerprints: DataFrame, radius: int, group_limit: int = 20_000) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``radius`` bits of each other.

    ``fingerprints`` has one column, fingerprint, without repeats.  A group of
    a table with more than ``group_limit`` members is dealt into blocks, and
    each pair of blocks is compared in a task of its own, so memory stays
    bounded and no pair is missed.
    """
    masks = covering_masks(radius)
    rows = fingerprints.select(F.explode(F.array(*[
        F.struct(F.lit(v).alias("table"), F.col("fingerprint").bitwiseAND(_signed(mask)).alias("masked"))
        for v, mask in enumerate(masks)])).alias("_"), "fingerprint").select("_.table", "_.masked", "fingerprint")
    large = stored(rows.groupBy("table", "masked").count().where(F.col("count") > group_limit).select(
        "table", "masked", F.ceil(2 * F.col("count") / group_limit).cast("int").alias("blocks")), "large-groups")
    rows = rows.withColumn("split", F.lit(0))
    if not large.isEmpty():
        block = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
        pairs = F.expr("transform(filter(sequence(0, blocks - 1), x -> x != block), "
                       "x -> least(x, block) * blocks + greatest(x, block))")
        dealt = (rows.drop("split").join(large, ["table", "masked"]).withColumn("block", block)
                 .select("table", "masked", F.explode(pairs).alias("split"), "fingerprint"))
        rows = rows.join(large, ["table", "masked"], "left_anti").select(dealt.columns).unionAll(dealt)
    rows = rows.select("table", "masked", "split", "fingerprint")
    return (rows.repartition("table", "masked", "split").sortWithinPartitions("table", "masked", "split")
            .mapInArrow(_links_in_groups(radius), "a long, b long").distinct())


def near_duplicates(docs: DataFrame, words: int = 4, radius: int = 4) -> DataFrame:
    """Group documents whose fingerprints link up, directly or through others.

    Returns doc_id, fingerprint (16 hexadecimal digits), component_id, the
    smallest doc_id reachable from the document over links of at most
    ``radius`` differing bits, and text_hash (``xxhash64``), which tells rows
    with equal ids apart.  Documents without words share fingerprint 0
    and link like any other.  Rows with a null id get the component of the
    others with their fingerprint; repeated rows come out as often as they
    occur.  Equal fingerprints are compared once, however many rows have them.
    """
    @F.pandas_udf("long")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([_signed(fingerprint(t, words)) for t in texts], dtype="int64")

    rows = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                              simhash(docs["text"].cast("string")).alias("fingerprint"),
                              F.xxhash64(docs["text"]).alias("text_hash")), "fingerprints")
    distinct = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    members = connected_components(close_fingerprints(distinct.select("fingerprint"), radius))
    members = distinct.join(members, distinct["fingerprint"] == members["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    # Stored, so that the last join sees two plain inputs and can split a hot fingerprint.
    groups = stored(members.join(smallest, "component").select("fingerprint", "component_id"), "groups")
    return rows.join(groups, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id", "text_hash")


def drop_near_duplicates(docs: DataFrame, words: int = 4, radius: int = 4) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest id; all columns stay.

    Rows without an id all stay, and so do rows that share the smallest id.
    """
    dropped = stored(near_duplicates(docs, words, radius).where("doc_id != component_id")
                     .select("doc_id", "text_hash").distinct(), "near-copies")
    # An id alone could also name a row of another group, which stays.
    return docs.join(dropped, (docs["doc_id"] == dropped["doc_id"])
                     & (F.xxhash64(docs["text"]) == dropped["text_hash"]), "left_anti")
