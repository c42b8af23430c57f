"""Repeated passages, hard negatives and the Merkle manifest against plain Python versions of their rules."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm.hard_negatives import mine_hard_negatives, tiles
from ledgerlake.llm.merkle import Shape, build_manifest
from ledgerlake.llm.repeated_passages import drop_repeated_passages

# --- repeated passages


def without_repeats(docs, window):
    """(kept, n_bytes, n_removed, n_spans) of each document by looking up every window."""
    seen, out = set(), []
    for doc_id, text in sorted(docs, key=lambda d: (d[0] is not None, d[0])):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - window + 1):
            part = data[i:i + window]
            if part in seen:
                gone[i:i + window] = b"\1" * window
            seen.add(part)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out.append((doc_id, kept, len(data), sum(gone), len([1 for x in bytes(gone).split(b"\0") if x])))
    return sorted(out, key=str)


def passages(df, window):
    return sorted((tuple(r) for r in drop_repeated_passages(df, window).collect()), key=str)


def word_texts(seed, n):
    """Made-up texts that share passages of all lengths around the threshold."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(2, 9)))
    shared = [" ".join(word() for _ in range(rng.randint(5, 40))) for _ in range(12)]
    docs = []
    for i in range(n):
        parts = []
        for _ in range(rng.randint(0, 6)):
            part = rng.choice(shared) if rng.random() < 0.6 else " ".join(word() for _ in range(rng.randint(1, 30)))
            cut = rng.randint(0, max(0, len(part) - 40))
            parts.append(part[cut:] if rng.random() < 0.5 else part[:len(part) - cut])
        docs.append((i, " ".join(parts)))
    return docs


@pytest.mark.parametrize("window", [60, 100])
def test_repeated_bytes_equal_brute_force(spark, window):
    docs = word_texts(window, 150)
    docs += [(200, None), (201, ""), (202, "x" * 99), (203, "y" * 100), (204, "y" * 101), (205, "ab" * 400),
             (206, docs[3][1]), (207, docs[3][1]), (None, docs[7][1])]
    df = spark.createDataFrame(docs, "doc_id long, text string").withColumn("kept", F.lit("other")).repartition(5)
    assert passages(df, window) == without_repeats(docs, window)


def test_texts_longer_than_a_chunk_lose_no_window(spark):
    rng = random.Random(5)
    block = "".join(rng.choices("abcdefghij ", k=700_000))
    docs = [(1, block), (2, "start " + block[300_000:600_000] + " end"), (3, block[524_200:524_400])]
    kept = {r.doc_id: (r.kept.decode(), r.n_removed, r.n_spans)
            for r in drop_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert kept == {1: (block, 0, 0), 2: ("start  end", 300_000, 1), 3: ("", 200, 1)}


def test_a_passage_in_every_document_stays_in_the_first(spark):
    line = "The same notice stands at the end of every single document of this made-up collection, word for word."
    docs = [(i, f"{hashlib.sha256(str(i).encode()).hexdigest()} {line}") for i in range(3000)]
    got = passages(spark.createDataFrame(docs, "doc_id long, text string").repartition(7), 100)
    assert got == without_repeats(docs, 100) and sum(r[2] > 0 for r in got) == 3000


def test_repeated_rows_count_as_one_document_and_empty_tables_work(spark):
    text = "".join(random.Random(1).choices("abcdef ", k=300))
    rows = spark.createDataFrame([(1, text), (1, text), (2, text)], "doc_id long, text string")
    assert sorted((r.doc_id, r.n_removed) for r in drop_repeated_passages(rows).collect()) == [(1, 0), (1, 0), (2, 300)]
    assert drop_repeated_passages(rows.limit(0)).collect() == []


# --- hard negatives

def hard_negatives(rows, every=100, k=5):
    usable = {}
    for vec_id, vector, label in rows:
        if None in (vec_id, vector, label) or any(x is None or not math.isfinite(x) for x in vector):
            continue
        usable[vec_id] = max(usable.get(vec_id, (-1, [])), (label, [float(np.float32(x)) for x in vector]))
    whole = {i: (label, [math.floor(256 * x) for x in v]) for i, (label, v) in usable.items()}
    out = set()
    for a, (label, q) in whole.items():
        if a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(q, v)), i, other) for i, (other, v) in whole.items() if i != a)
        for s, p, _ in [x for x in scored if x[2] == label][:k]:
            near = [x for x in scored if x[2] != label and 80 * -s <= 100 * -x[0] <= 100 * -s][:k]
            out |= {(a, p, rank, i, -s, -t) for rank, (t, i, _) in enumerate(near, 1)}
    return out


def vectors_frame(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")


def test_hard_negatives_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] + 0.4 * rng.normal(size=8)).tolist(), int(rng.integers(4))) for i in range(1500)]
    rows += [(2000 + i, rows[100][1], i % 4) for i in range(40)]  # ties
    rows += [(3000, None, 1), (3100, [1.0, None], 1), (3200, [float("nan")] * 8, 1), (3300, [float("inf")] * 8, 2),
             (3400, rows[5][1], None), (None, rows[5][1], 1), (3500, [], 1), (3600, [0.5, 0.5], 1), (100, rows[3][1], 3)]
    df = vectors_frame(spark, rows).withColumn("score", F.lit("other"))
    want = hard_negatives(rows)
    assert len(want) > 100
    got = mine_hard_negatives(df, page_rows=32, block=7).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_huge_components_and_empty_tables(spark):
    rows = [(0, [3e9, 1.0], 1), (1, [2e3, 5.0], 1), (2, [2e3, 4.0], 2), (3, [1e30, 1.0], 1), (4, [1e30, 0.0], 2)]
    got = {(r.positive_id, r.negative_id) for r in mine_hard_negatives(vectors_frame(spark, rows)).collect()}
    assert got == {(3, 4), (1, 2)}
    assert mine_hard_negatives(vectors_frame(spark, [])).collect() == []


def test_tiles_hold_every_row_once():
    rows = np.random.default_rng(0).normal(size=(1001, 3))
    pages = list(tiles(rows, 50))
    assert sorted(np.concatenate(pages)) == list(range(1001)) and max(map(len, pages)) <= 50


# --- manifest

def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def tree_of(nodes, arity):
    """The root, and the siblings of every leaf, by hashing level after level."""
    paths = [[] for _ in nodes]
    below = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, under = [], []
        for i in range(0, len(nodes), arity):
            run = nodes[i:i + arity]
            for k in range(len(run)):
                for leaf in below[i + k]:
                    paths[leaf] += run[:k] + run[k + 1:]
            above.append(digest(*run))
            under.append([x for b in below[i:i + arity] for x in b])
        nodes, below = above, under
    return nodes[0], paths


def manifest_of(rows, arity):
    """Per row: leaf, subroot, root and proof."""
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = []
    for name in names:
        ordered = sorted(groups[name], key=lambda r: (r[0] is not None, r[0], leaf_of(r)))
        trees.append((ordered, *tree_of([leaf_of(r) for r in ordered], arity)))
    root, upper = tree_of([t[1] for t in trees], arity)
    return {row: (leaf_of(row), subroot, root, "".join(path + upper[k]))
            for k, (ordered, subroot, paths) in enumerate(trees) for row, path in zip(ordered, paths)}


@pytest.mark.parametrize("shape", [Shape(2, 2), Shape(3, 2), Shape()])
def test_manifest_equals_hashing_level_after_level(spark, shape):
    langs = ["en"] * 130 + ["é", None, "de", "de", "zz"] + ["fr"] * 17
    rows = [(i * 3, lang, None if i % 11 == 0 else f"text {i} ü") for i, lang in enumerate(langs)] + [(None, "fr", "")]
    df = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumn("root", F.lit("other"))
    manifest = build_manifest(df, ["doc_id", "lang", "text"], shape=shape)
    changed = df.withColumn("text", F.when(F.col("doc_id") % 2 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text")))
    want = manifest_of(rows, shape.arity)
    got = {r.doc_id: r for r in manifest.verify(changed).collect()}
    assert len(got) == len(rows)
    for row, (leaf, subroot, root, proof) in want.items():
        r = got[row[0]]
        assert (r.leaf, r.subroot, r.root) == (leaf, subroot, root)
        assert "".join(s["left"] + s["right"] for s in r.path) == proof
        tampered = row[0] is not None and row[0] % 2 == 0 and row[2] is not None
        assert r.verified == (not tampered) == (r.folded_root == root)


def test_rows_that_share_a_key_and_missing_rows(spark):
    rows = [(1, "en", "a"), (1, "en", "b"), (1, "en", "b"), (None, None, None), (None, None, None)]
    frame = lambda rows: spark.createDataFrame(rows, "doc_id long, lang string, text string")
    manifest = build_manifest(frame(rows), ["doc_id", "lang", "text"])
    assert [r.verified for r in manifest.verify(frame(rows)).collect()] == [True] * 5
    odd = {r.doc_id: r.verified for r in manifest.verify(frame([(1, "en", "c"), (7, "en", "a")])).collect()}
    assert odd == {1: False, 7: False}
    empty = build_manifest(frame([]), ["doc_id", "lang", "text"])
    assert [(r.root, r.verified) for r in empty.verify(frame(rows[:1])).collect()] == [(None, False)]
