"""Drop merges: stored in place, as one plan, and as a stream that survives restarts."""

from __future__ import annotations

import pyarrow.compute as pc
import pytest
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ledgerlake.operators.merge import judge_drop_rows, latest_versions
from ledgerlake.plans import jobs
from ledgerlake.sources.drops import DROP_LINE_SCHEMA, parse_drop_lines
from ledgerlake.sources.feeds import FEED_COLUMNS
from ledgerlake.streaming import drops_stream as S


def _rows(df, drop=("loaded_at",)):
    cols = [c for c in df.columns if c not in drop]
    return sorted(tuple(r) for r in df.select(*cols).collect())


def _winners(spark, feed_dir):
    rows, _ = parse_drop_lines(jobs.read_drop_lines(spark, feed_dir))
    judged = judge_drop_rows(rows, jobs.report_gold(spark, feed_dir))
    return latest_versions(judged.where(F.col("reason").isNull()).drop("reason"))


@pytest.fixture(params=["sf0.01", "odd"])
def drop_tables(request, sf001, odd):
    return {"sf0.01": sf001, "odd": odd}[request.param]


def test_stored_merge_equals_plan_and_brute_force(spark, drop_tables):
    sf001 = drop_tables
    stored = _rows(jobs.drops_upsert(spark, sf001))
    assert stored == _rows(jobs.drops_merged(spark, sf001))
    fact = {(r[0], r[1]): r for r in _rows(jobs.gold_from_feeds(spark, sf001).fact)}
    winners = {(r.OrderID, r.ProductID) for r in _winners(spark, sf001).collect()}
    assert winners
    kept = {k for k in fact if k not in winners}
    assert {(r[0], r[1]) for r in stored} == kept | winners
    assert len(stored) == len(kept | winners)
    # A second run with the same drops changes nothing but loaded_at.
    assert _rows(jobs.drops_upsert(spark, sf001)) == stored


def _split_drops(feed_dir, folder, parts=3):
    table = pq.read_table(f"{feed_dir}/order_drops.parquet")
    times = sorted(set(table.column("ArrivedAt").to_pylist()))
    cuts = [times[len(times) * i // parts] for i in range(1, parts)] + [None]
    lower, files = None, []
    for i, upper in enumerate(cuts):
        mask = None
        if lower is not None:
            mask = pc.greater_equal(table.column("ArrivedAt"), lower)
        if upper is not None:
            below = pc.less(table.column("ArrivedAt"), upper)
            mask = below if mask is None else pc.and_(mask, below)
        part = table if mask is None else table.filter(mask)
        files.append((f"{folder}/order_drops_part{i}.parquet", part))
        lower = upper
    return files


def test_stream_restart_gives_the_batch_result(spark, sf001, tmp_path):
    src, out = tmp_path / "incoming", tmp_path / "out"
    src.mkdir()
    files = _split_drops(sf001, src)
    dims = jobs.report_gold(spark, sf001)
    for upto in (1, len(files)):
        for path, part in files[:upto]:
            pq.write_table(part, path)
        lines = S.read_drop_stream(spark, f"{src}/order_drops*.parquet", files_per_batch=1)
        for q in S.start_version_queries(lines, dims, str(out)):
            q.awaitTermination()
    got = _rows(S.current_order_lines(spark, str(out)))
    expected = _rows(_winners(spark, sf001).select(*S.CURRENT_COLUMNS))
    assert got == expected
    assert got == _rows(jobs.order_drops_stream(spark, sf001))
    daily = _rows(S.daily_sales(S.current_order_lines(spark, str(out))))
    winners = _winners(spark, sf001)
    expected_daily = _rows(winners.groupBy("OrderDate").agg(
        F.count(F.lit(1)).alias("Lines"), F.sum("Quantity").cast("bigint").alias("Units"),
        F.sum("Sales").cast("decimal(22,2)").alias("Sales")))
    assert daily == expected_daily
    assert daily == _rows(jobs.drop_sales_by_day_stream(spark, sf001))


def test_stream_job_takes_only_new_files(spark, sf001, tmp_path):
    for name in FEED_COLUMNS:
        (tmp_path / f"{name}.parquet").symlink_to(f"{sf001}/{name}.parquet")
    files = _split_drops(sf001, tmp_path)
    pq.write_table(files[0][1], files[0][0])
    first = jobs.order_drops_stream(spark, str(tmp_path))
    held = first.count()
    for path, part in files[1:]:
        pq.write_table(part, path)
    assert _rows(jobs.order_drops_stream(spark, str(tmp_path))) == _rows(_winners(spark, sf001).select(*S.CURRENT_COLUMNS))
    assert first.count() == held  # the earlier result still reads its own version


def test_long_quoted_fields_are_parsed(spark):
    # A made-up address with commas and quotes, far longer than any stack is deep.
    address = 'a, "b" ' * 20_000
    line = ",".join(["1", "2", "3", "4", "2025-07-01", "", "Shipped", '"' + address.replace('"', '""') + '"', "x", "1", "2.00", "\\N"])
    lines = spark.createDataFrame([("incoming/orders_20250701_s001.csv", 2, None, line), ("f", 3, None, "1,2")], DROP_LINE_SCHEMA)
    rows, malformed = parse_drop_lines(lines)
    row, = rows.collect()
    assert row.ShipAddress == address and row.CreationTime is None
    assert [(r.LineNo, r.Line) for r in malformed.collect()] == [(3, "1,2")]
