"""Token store, packing and sharding: exact round trips on small tables."""

from __future__ import annotations

import os
import random
from zlib import crc32

import numpy as np
import pytest

from ledgerlake.llm.packing import HarmonicPacker, class_length, pack
from ledgerlake.llm.sharding import RowPermutation, assign_shards
from ledgerlake.llm.token_ids import WordTokenizer
from ledgerlake.llm.token_store import AddressableIds, read_documents, token_at, write_tokens
from ledgerlake.session import scratch_path

TEXTS = [None, "", " ", "one", "two words", "double  space and\ttab", "trailing space ", "\n\nlines\n  indented\n", "a\nb\n\nc", "a\n\n\nb", "end\n", "end\n\n", "end \n", "\nstart", "Ünïcödé naïve 東京 🙂",
         "don't we'll 12345 !!!", "no break  em", "control\x1cseparator \x1f x", "a <|endoftext|> b", "word " * 3000,
         "Mixed CASE, (both) \"quoted\" end... it's. x\u0301! <|EndOfText|> I\u0307. ΑΣ. 5%% a5. _b_"]


def tokenizer_file(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def expected_ids(name):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


@pytest.mark.parametrize("name, spaced", [("word_bpe_49k.json", False), ("byte_bpe_50k.json", True)])
def test_cached_words_give_the_ids_of_whole_texts(name, spaced):
    tokenizer = WordTokenizer(tokenizer_file(name), spaced, max_words=5)
    for _ in range(2):
        got = [np.frombuffer(x, "<u4").tolist() for x in tokenizer.encode(TEXTS)]
        assert got == expected_ids(name)


@pytest.mark.parametrize("name, spaced", [("word_bpe_49k.json", False), ("byte_bpe_50k.json", True)])
def test_random_texts_get_the_ids_of_whole_texts(name, spaced):
    from tokenizers import Tokenizer

    rng = random.Random(11)
    letters = "aeinrstİIıßÄéÉñŞğΣσЖжǅŉΐ" + "'.,:;!?-()\"_5%" + "  \n"
    texts = ["BELEDİYESİ. TARİHİ: 5", *("".join(rng.choices(letters, k=rng.randint(1, 80))) for _ in range(8000))]
    whole = Tokenizer.from_file(tokenizer_file(name)).encode_batch(texts, add_special_tokens=False)
    got = WordTokenizer(tokenizer_file(name), spaced).encode(texts)
    assert [t for t, w, g in zip(texts, whole, got) if np.frombuffer(g, "<u4").tolist() != w.ids] == []


@pytest.mark.parametrize("size", [0, 1, 511, 512, 513, 5000])
def test_any_id_is_addressable(size):
    ids = np.random.default_rng(size).integers(0, 2 ** np.random.default_rng(1).integers(1, 32, size), dtype=np.uint32)
    codes = AddressableIds(AddressableIds.encode(ids))
    assert len(codes) == size and (codes.all() == ids).all()
    for i in random.Random(0).sample(range(size), min(size, 300)):
        assert codes[i] == ids[i]
    with pytest.raises(IndexError):
        codes[size]


def test_store_holds_all_documents_in_order(spark):
    rows = [(i * 7 % 1000, t, "extra") for i, t in enumerate(TEXTS)]
    path = scratch_path(spark, "test-tokens")
    write_tokens(spark.createDataFrame(rows, "doc_id long, text string, start string"), path, tokenizer_file("word_bpe_49k.json"), 1)
    want, stream = {}, []
    for (doc_id, _, _), ids in sorted(zip(rows, expected_ids("word_bpe_49k.json"))):
        want[doc_id] = (len(stream), ids + [1])
        stream += ids + [1]
    got = {r.doc_id: (r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in read_documents(spark, path).collect()}
    assert got == want
    assert [token_at(spark, path, i) for i in (0, 17, len(stream) - 1)] == [stream[i] for i in (0, 17, -1)]
    with pytest.raises(IndexError):
        token_at(spark, path, len(stream))


def test_class_lengths_divide_the_capacity():
    for tokens in range(1, 2049):
        length = class_length(tokens, 2048)
        assert length == max(2048 // k for k in range(1, 2049) if 2048 // k <= tokens)


def test_packing_places_every_id_once_with_little_padding():
    rng = random.Random(4)
    packer, docs = HarmonicPacker(2048), {}
    pieces = []
    for doc_id in range(800):
        docs[doc_id] = np.arange(rng.choice([1, 5, 300, 1500, 2048, 9000]) + rng.randrange(90), dtype="<u4") + doc_id * 10_000
        pieces += packer.add(doc_id, docs[doc_id].tobytes())
    pieces += packer.close()
    sequences = {}
    for doc_id, start, length, total, sequence, offset, ids in pieces:
        assert total == len(docs[doc_id])
        assert (np.frombuffer(ids, "<u4") == docs[doc_id][start:start + length]).all() and length == len(ids) // 4 > 0
        sequences.setdefault(sequence, []).append((offset, length))
    assert sum(p[2] for p in pieces) == sum(map(len, docs.values()))
    assert len({(p[0], p[1]) for p in pieces}) == len(pieces)
    padding = 0
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
        padding += 0 if end & (end - 1) == 0 else 2048 - end
    assert padding < 0.01 * sum(map(len, docs.values()))


def test_packing_reads_every_row(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)) + [(None, "no id")], "doc_id long, text string").repartition(3)
    pieces = pack(docs, tokenizer_file("byte_bpe_50k.json"), end_id=1, capacity=64).collect()
    for doc_id, ids in enumerate(expected_ids("byte_bpe_50k.json")):
        own = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        assert np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist() == ids + [1]
    assert sum(p.length for p in pieces if p.doc_id is None) == 3
    assert pack(docs.limit(0), tokenizer_file("byte_bpe_50k.json"), end_id=1).count() == 0


@pytest.mark.parametrize("n", [1, 2, 3, 100, 4097])
def test_permutation_is_a_bijection_with_an_inverse(n):
    permutation = RowPermutation(n, seed=5)
    places = permutation.place(range(n))
    assert sorted(places) == list(range(n))
    assert (permutation.row_at(places) == np.arange(n)).all()


def test_shards_differ_by_one_row_and_slots_have_no_gaps(spark):
    rows = [(i * 3, "x" * (i % 50), i) for i in range(500)] + [(None, None, 0), (3, "again", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard long")
    got = assign_shards(docs, 7, seed=1).collect()
    assert sorted((r.doc_id or -1, r.size, r.text_crc32) for r in got) == sorted(
        (i or -1, len(t or "") + 8, crc32((t or "").encode())) for i, t, _ in rows)
    slots = [sorted(r.slot for r in got if r.shard == s) for s in range(7)]
    assert all(s == list(range(len(s))) for s in slots)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1
    # The deal depends on the rows alone, and anyone can compute it.
    again = assign_shards(docs.repartition(5), 7, seed=1).collect()
    assert {(r.row, r.shard, r.slot) for r in again} == {(r.row, r.shard, r.slot) for r in got}
    place = RowPermutation(len(rows), seed=1).place([r.row for r in got])
    assert [(p % 7, p // 7) for p in place] == [(r.shard, r.slot) for r in got]
    assert assign_shards(docs.limit(0), 7).count() == 0
