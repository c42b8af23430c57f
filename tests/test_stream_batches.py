"""Tables written batch by batch: merges lose nothing, and replays replace their own batch."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from ledgerlake.streaming.batches import BatchTable


def _largest(rows):
    return rows.groupBy("k").agg(F.max("v").alias("v"))


def test_merges_keep_every_value_and_bound_what_readers_open(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "t", _largest, every=3)
    assert table.read() is None
    expected: dict[int, int] = {}
    for batch in range(8):
        rows = [(batch % 4, batch * 7 % 5), (100 + batch, batch)]
        frame = spark.createDataFrame(rows, "k int, v int")
        earlier = dict(expected)
        for k, v in rows:
            expected[k] = max(v, expected.get(k, v))
        table.write(spark.createDataFrame([(-1, 1)], "k int, v int"), batch)  # an attempt that is replayed
        table.write(frame, batch)
        assert dict(map(tuple, table.read().collect())) == expected
        if batch:
            assert dict(map(tuple, table.read(before=batch).collect())) == earlier
        assert len(table._parts(None)[1]) <= 5
    assert table._complete(table.merged) == [3, 6]


def test_an_unfinished_merge_is_passed_over(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "t", lambda rows: rows, every=2)
    for batch in range(3):
        table.write(spark.range(batch, batch + 1), batch)
    (tmp_path / "merged" / "t" / "before=2" / "_SUCCESS").unlink()  # as if the run had ended while merging
    assert Counter(r.id for r in table.read().collect()) == Counter([0, 1, 2])
    table.write(spark.range(2, 3), 2)
    assert table._complete(table.merged) == [2]
    assert Counter(r.id for r in table.read().collect()) == Counter([0, 1, 2])
