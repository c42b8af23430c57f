"""Finding benchmark questions and answers in training texts.

All windows of the benchmark go into one Aho-Corasick automaton.  Its alphabet
is words: each benchmark word has a character of its own, so a text is scanned
once with one step per word, and a hit's word numbers lead back to offsets in
the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.storage import free_name, stored

# Digits, lower-case letters and everything beyond ASCII.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
FIRST_CHARACTER = 0x10000  # beyond the surrogates
# The same rule on UTF-8 bytes: A-Z in lower case, a blank for all that is in no word.
IN_WORDS = bytes(ord(c) if WORD.fullmatch(c := chr(b).lower()) else 32 for b in range(128)) + bytes(range(128, 256))
SCAN_TYPE = ("n_words long, item_ids array<string>, hits array<struct<first:int,last:int,begin:int,end:int>>")


def lower(text: str | None) -> str:
    """The text with A-Z in lower case, as long as before."""
    return (text or "").encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def words_of(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").translate(IN_WORDS).split()


class WindowAutomaton:
    """Finds every window of ``window`` successive words of the items; a shorter item is one window."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        import ahocorasick

        self.characters: dict[bytes, str] = {}
        owners: dict[str, set[str]] = {}
        for item_id, text in items:
            codes = "".join(self.characters.setdefault(w, chr(FIRST_CHARACTER + len(self.characters)))
                            for w in words_of(text))
            for i in range(max(1, len(codes) - window + 1) if codes else 0):
                owners.setdefault(codes[i:i + window], set()).update([item_id] if item_id is not None else [])
        self.automaton = ahocorasick.Automaton()
        for codes, ids in owners.items():
            self.automaton.add_word(codes, (len(codes), ids))
        if owners:
            self.automaton.make_automaton()
        self.empty = not owners

    def scan(self, text: str | None) -> tuple[int, list[tuple[int, int]], set[str]]:
        """The number of words, the merged ranges of words that are hit, and the items found."""
        words = words_of(text)
        ranges: list[tuple[int, int]] = []
        found: set[str] = set()
        if words and not self.empty:
            get = self.characters.get
            for last, (length, ids) in self.automaton.iter("".join([get(w, " ") for w in words])):
                first = last - length + 1
                while ranges and ranges[-1][1] >= first - 1:  # hits come in the order of their ends
                    first = min(first, ranges.pop()[0])
                ranges.append((first, last))
                found |= ids
        return len(words), ranges, found


def _scanner(items: list[tuple[str, str | None]], window: int):
    automata: list[WindowAutomaton] = []

    @F.pandas_udf(SCAN_TYPE)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        if not automata:
            automata.append(WindowAutomaton(items, window))
        for texts in batches:
            rows = []
            for text in texts:
                n, ranges, found = automata[0].scan(text)
                hits = []
                if ranges:
                    at = [m.span() for m in WORD.finditer(lower(text))]
                    hits = [{"first": a, "last": b, "begin": at[a][0], "end": at[b][1]} for a, b in ranges]
                rows.append((n, sorted(found), hits))
            yield pd.DataFrame(rows, columns=["n_words", "item_ids", "hits"])

    return scan


def _scanned_in_parts(docs: DataFrame, items: DataFrame, parts: int, window: int, column: str) -> DataFrame:
    """``docs`` with the scan results of several automata in ``column``.

    What a scan finds depends on the text alone, so only the digests of texts
    with hits are stored, once each, and no text is written.
    """
    text = F.col("text").cast("string")
    own, key = free_name(docs, "_digest"), F.sha2(text, 256)
    found = None
    for k in range(parts):
        some = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == k)
        scan = _scanner([tuple(r) for r in some.collect()], window)
        hit = stored(docs.select(key.alias("digest"), scan(text).alias("scan")).where(F.size("scan.hits") > 0)
                     .select("digest", "scan.item_ids", "scan.hits").dropDuplicates(["digest"]), "benchmark-hits")
        found = hit if found is None else found.unionAll(hit)
    hits = F.array_sort(F.flatten(F.collect_list("hits")))
    merged = F.reduce(hits, F.array().cast("array<struct<first:int,last:int,begin:int,end:int>>"), lambda done, x: F.when(
        (F.size(done) > 0) & (F.element_at(done, -1)["last"] >= x["first"] - 1),
        F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
            F.element_at(done, -1)["first"].alias("first"),
            F.greatest(F.element_at(done, -1)["last"], x["last"]).alias("last"),
            F.element_at(done, -1)["begin"].alias("begin"),
            F.greatest(F.element_at(done, -1)["end"], x["end"]).alias("end"))))).otherwise(F.concat(done, F.array(x))))
    found = stored(found.groupBy(F.col("digest").alias(own)).agg(F.struct(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("item_ids"),
        merged.alias("hits")).alias("_found")), "benchmark-hits")
    # Without items, the scan only counts words.
    counted = docs.withColumn(column, _scanner([], window)(text)).withColumn(own, key)
    found = found.withColumnRenamed("_found", free := free_name(counted, "_found"))
    return (counted.join(found, own, "left")
            .withColumn(column, F.when(F.col(free).isNull(), F.col(column)).otherwise(F.struct(
                F.col(column)["n_words"].alias("n_words"), F.col(free)["item_ids"].alias("item_ids"),
                F.col(free)["hits"].alias("hits")))).drop(own, free))


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = 13, one_in: int = 20,
                   automaton_bytes: int = 2_000_000, column: str = "benchmark") -> DataFrame:
    """Every column of ``docs`` and a struct of what was found in ``column``, which replaces one of that name.

    Its fields: n_words, item_ids (sorted, as strings), hits (ranges of words
    with their offsets in the text), n_hit (words in hits) and contaminated,
    which holds if at least one word in ``one_in`` is hit.  A null text or item
    has no words and matches nothing.  An item without an id hits words like any
    other, but item_ids can't name it.

    The benchmark is read in parts of at most ``automaton_bytes`` of text (or
    one item), whose automaton takes some 400 MB.  One part is the rule; for
    more, the texts are read once for each part, so that no worker ever holds
    more than one automaton, and the hits are joined back.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-total // automaton_bytes) or 1
    if parts == 1:
        # Named anew first, so that the plan runs the scan once.
        scan = _scanner([tuple(r) for r in items.collect()], window)
        name = free_name(docs, "_scan")
        kept = docs.withColumn(name, scan(F.col("text").cast("string"))).withColumn(column, F.col(name)).drop(name)
    else:
        kept = _scanned_in_parts(docs, items, parts, window, column)
    n_hit = F.reduce(F.col(column)["hits"], F.lit(0).cast("long"), lambda n, x: n + x["last"] - x["first"] + 1)
    kept = kept.withColumn(column, F.col(column).withField("n_hit", n_hit))
    n_hit, n_words = F.col(column)["n_hit"], F.col(column)["n_words"]
    return kept.withColumn(column, F.col(column).withField(
        "contaminated", (n_hit > 0) & (n_hit * one_in >= n_words)))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 13, one_in: int = 20) -> DataFrame:
    """The documents that aren't contaminated, with their own columns."""
    found = free_name(docs, "_found")
    return (find_benchmark(docs, benchmark, window, one_in, column=found).where(~F.col(found)["contaminated"])
            .select(docs.columns))
