"""Exact, near and line deduplication against plain Python versions of their rules."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from ledgerlake.llm.components import connected_components
from ledgerlake.llm.exact_dedup import DigestIndex, drop_copies
from ledgerlake.llm.line_dedup import LineRuns, drop_repeated_lines, repeated_lines
from ledgerlake.llm.simhash import (
    close_fingerprints,
    covering_masks,
    drop_near_duplicates,
    fingerprint,
    near_duplicates,
)
from ledgerlake.session import scratch_path

LONG = "a shared line that is long enough to count"


def docs_frame(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string")


def index(spark):
    return DigestIndex(spark, scratch_path(spark, "test-index"), buckets=4)


def lower(text):
    return (text or "").encode().lower().decode()


# --- exact copies

EXACT = [(1, "Same Text"), (2, "same text"), (3, None), (4, ""), (5, "ÄRGER"), (6, "ärger"), (7, "SAME TEXT"),
         (8, "x" * 200_000), (None, "same text"), (9, "twice"), (9, "twice")]


def test_copies_are_found_after_lower_casing_ascii_only(spark):
    got = {(r.doc_id, r.digest.hex()): (r.keep_id, r.group_size, r.kept) for r in index(spark).add(docs_frame(spark, EXACT)).collect()}
    groups = defaultdict(list)
    for i, t in EXACT:
        groups[lower(t)].append(i)
    want = {}
    for i, t in EXACT:
        ids = groups[lower(t)]
        keep = max(x for x in ids if x is not None)
        want[i, hashlib.sha256(lower(t).encode()).hexdigest()] = (keep, len(ids), i == keep)
    assert got == want


def test_later_batches_lose_texts_that_the_index_holds(spark):
    store = index(spark)
    store.add(docs_frame(spark, [(1, "one"), (2, "two")]), "monday").collect()
    second = docs_frame(spark, [(3, "ONE"), (4, "three"), (5, "three")])
    rows = {r.doc_id: (r.keep_id, r.kept) for r in store.add(second, "tuesday").collect()}
    assert rows == {3: (1, False), 4: (5, False), 5: (5, True)}
    # The same batch again: the same decisions, and nothing is added twice.
    again = {r.doc_id: (r.keep_id, r.kept) for r in store.add(second, "tuesday").collect()}
    assert again == rows
    assert store.entries().count() == 3
    # Opened anew, the index still holds its texts.
    reopened = DigestIndex(spark, store.path, buckets=4)
    assert not reopened.add(docs_frame(spark, [(9, "two")]), "wednesday").first().kept


def test_drop_copies_keeps_other_columns_and_one_row_per_text(spark):
    docs = spark.createDataFrame([(i, t, "mine", k) for k, (i, t) in enumerate(EXACT)],
                                 "doc_id long, text string, digest string, kept int")
    left = drop_copies(docs, index(spark))
    assert left.columns == docs.columns
    assert sorted(lower(r.text)[:9] for r in left.collect()) == sorted(["same text", "", "Ärger", "ärger", "x" * 9, "twice"])


def test_empty_tables(spark):
    none = docs_frame(spark, [])
    assert index(spark).add(none).count() == 0
    assert near_duplicates(none).count() == 0
    assert drop_repeated_lines(none, LineRuns(spark, scratch_path(spark, "test-runs"))).count() == 0


# --- near copies

def plain_fingerprint(text, n=4):
    words = lower(text).split()
    shingles = [" ".join(words[i:i + n]) for i in range(len(words) - n + 1)] or [" ".join(words)] * bool(words)
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


def plain_components(values, radius):
    group = list(range(len(values)))
    for i, x in enumerate(values):
        for j in range(i):
            if (x ^ values[j]).bit_count() <= radius:
                a, b = group[i], group[j]
                group = [min(a, b) if g in (a, b) else g for g in group]
    return group


def test_fingerprints_follow_the_majority_of_shingle_hashes():
    for text in [None, "", " \t\n", "One", "one two three", "A b c d", "the cat sat on the mat " * 3, "ärger Über alles und mehr"]:
        assert fingerprint(text, 4) == plain_fingerprint(text)


@pytest.mark.parametrize("radius", [1, 3, 4])
def test_some_mask_covers_every_close_pair(radius):
    rng = random.Random(1)
    masks = covering_masks(radius)
    assert len(masks) == 2 ** (radius + 1) - 1
    for _ in range(3000):
        differing = sum(1 << b for b in rng.sample(range(64), radius))
        assert any(not differing & mask for mask in masks)


def test_near_duplicates_match_a_comparison_of_all_pairs(spark):
    rng = random.Random(2)
    texts = []
    for _ in range(12):
        words = [f"w{rng.randrange(500)}" for _ in range(150)]
        for _ in range(6):
            changed = list(words)
            for _ in range(rng.randrange(4)):
                changed[rng.randrange(150)] = "changed"
            texts.append(" ".join(changed))
    texts += ["", None, "   ", texts[0], "short text"]
    rows = [(100 + i, t) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in near_duplicates(docs_frame(spark, rows)).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert got == {100 + i: (p, 100 + g) for i, (p, g) in enumerate(zip(prints, plain_components(prints, 4)))}
    kept = drop_near_duplicates(docs_frame(spark, rows)).collect()
    assert {r.doc_id for r in kept} == {c for _, c in got.values()}


def test_an_id_in_two_groups_is_dropped_from_one_only(spark):
    rng = random.Random(4)
    one, other = (" ".join(f"w{rng.randrange(500)}" for _ in range(50)) for _ in range(2))
    docs = spark.createDataFrame([(5, one, 1), (7, one, 2), (2, other, 3), (5, other, 4), (None, other, 5)],
                                 "doc_id long, text string, text_hash int")
    assert sorted(r.text_hash for r in drop_near_duplicates(docs).collect()) == [1, 3, 5]


def test_columns_of_any_name_survive_copies_being_dropped(spark):
    docs = spark.createDataFrame([(1, "same", 1, 2, 3), (2, "Same", 4, 5, 6)],
                                 "doc_id long, text string, _own int, _dropped int, _digest int")
    left = drop_copies(docs, index(spark))
    assert left.columns == docs.columns
    assert [tuple(r) for r in left.collect()] == [(2, "Same", 4, 5, 6)]


def test_large_groups_are_compared_in_blocks_without_loss(spark):
    rng = np.random.default_rng(3)
    centre = int(rng.integers(0, 2**62))
    values = sorted({centre ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 7), replace=False)) for _ in range(150)})
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in values]
    links = close_fingerprints(spark.createDataFrame(signed, "fingerprint long"), 4, group_limit=10)
    found = {r.node: r.component for r in connected_components(links).collect()}
    want = plain_components(values, 4)
    for i in range(len(values)):
        for j in range(i):
            a, b = signed[i][0], signed[j][0]
            assert (want[i] == want[j]) == (found.get(a, a) == found.get(b, b))


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(1, 61)}, 101: 100}


# --- repeated lines

def plain_lines(docs, min_docs=3):
    key = lambda line: lower(line.strip(" \t\n\x0b\f\r"))
    held = defaultdict(set)
    for i, text in docs:
        for line in (text or "").split("\n"):
            held[key(line)].add(i)
    out = {}
    for i, text in docs:
        lines = (text or "").split("\n")
        left = [x for x in lines if len(key(x)) < 20 or len(held[key(x)]) < min_docs or i == max(held[key(x)])]
        out[i] = ("\n".join(left), len(lines), len(lines) - len(left))
    return out


def test_repeated_lines_stay_in_the_last_document_only(spark):
    docs = [(1, f"{LONG}\nown line of the first document\n{LONG}"), (2, f"  {LONG.upper()}\t\nshort"), (3, f"short\n{LONG}\n{LONG}"),
            (4, None), (5, ""), (6, "short"), (7, "held by two documents only"), (8, "held by two documents only"),
            (9, "\n\n"), (10, f"{LONG}\r\n" * 3 + "ÄÖÜ " * 20_000)]
    got = drop_repeated_lines(docs_frame(spark, docs), LineRuns(spark, scratch_path(spark, "test-runs")))
    assert {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in got.collect()} == plain_lines(docs)


def test_runs_remember_earlier_batches_and_merge_by_level(spark):
    runs = LineRuns(spark, scratch_path(spark, "test-runs"), fan_in=2)
    first = drop_repeated_lines(docs_frame(spark, [(1, LONG), (2, LONG)]), runs)
    assert [r.n_dropped for r in first.collect()] == [0, 0]
    # The third document with the line comes later: the line is known by now, so it goes.
    second = drop_repeated_lines(docs_frame(spark, [(3, LONG), (4, "another line, new with this batch")]), runs)
    assert {r.doc_id: r.n_dropped for r in second.collect()} == {3: 1, 4: 0}
    drop_repeated_lines(docs_frame(spark, [(5, "x")]), runs).collect()  # full levels are merged by the next batch
    _, live = runs.live()
    assert sorted(level for _, level, _ in live) == [0, 1]
    merged = runs.read([run for run, level, _ in live if level == 1])
    assert sorted(r.docs for r in merged.collect()) == [1, 3]


def test_stored_runs_are_joined_and_merged_without_a_shuffle(spark):
    path = scratch_path(spark, "test-runs")
    for k in range(2):
        drop_repeated_lines(docs_frame(spark, [(k, LONG), (k + 10, f"{LONG} and {k}")]), LineRuns(spark, path, buckets=4))
    runs = LineRuns(spark, path, buckets=4)  # as a later session opens them
    new, old = [run for run, *_ in runs.live()[1]]
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = repeated_lines(runs.read([new]), runs.read([old]), min_docs=2)
        merged = runs.read([new, old]).groupBy("line").count()
        assert [r.docs for r in found.collect()] == [1]
        assert sorted(r["count"] for r in merged.collect()) == [1, 1, 2]
        for df in (found, merged):
            assert "Exchange" not in df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_a_batch_of_lines_can_be_repeated(spark):
    runs = LineRuns(spark, scratch_path(spark, "test-runs"), fan_in=2)
    drop_repeated_lines(docs_frame(spark, [(1, LONG)]), runs, batch="monday").collect()
    batch = docs_frame(spark, [(2, LONG), (3, "a line that three documents of one batch share"),
                               (4, "a line that three documents of one batch share"),
                               (5, "a line that three documents of one batch share"), (6, "a line that a single document holds")])
    results = [sorted((r.doc_id, r.text) for r in drop_repeated_lines(batch, runs, batch="tuesday").collect()) for _ in range(3)]
    assert results[0] == results[1] == results[2]
    assert [i for i, text in results[0] if text] == [2, 5, 6]
