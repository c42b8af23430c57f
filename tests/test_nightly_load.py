"""The nightly load: any split and order of drop files gives one fact, and runs can be repeated."""

from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from ledgerlake.plans import jobs
from ledgerlake.plans.versions import file_states
from ledgerlake.plans.warehouse import Warehouse
from ledgerlake.sources.feeds import FEED_COLUMNS


def rows(df):
    columns = [c for c in df.columns if c != "loaded_at"]
    return sorted(tuple(r) for r in df.select(*columns).collect())


@pytest.fixture()
def incoming(sf0001, tmp_path):
    """A feed folder without drops, and a function that lets drop files in."""
    for name in FEED_COLUMNS:
        (tmp_path / f"{name}.parquet").symlink_to(f"{sf0001}/{name}.parquet")
    (tmp_path / "order_drops.parquet").mkdir()
    table = pq.read_table(f"{sf0001}/order_drops.parquet")

    def arrive(part, files):
        pq.write_table(table.filter(pc.is_in(table.column("DropFile"), pa.array(files))),
                       tmp_path / "order_drops.parquet" / f"{part}.parquet")

    names = sorted(set(table.column("DropFile").to_pylist()))
    random.Random(4).shuffle(names)
    return str(tmp_path), names, arrive


def test_files_in_any_order_give_the_merged_fact(spark, sf0001, incoming):
    folder, names, arrive = incoming
    third = len(names) // 3
    for part, files in enumerate((names[:third], names[third:2 * third], names[2 * third:])):
        arrive(part, files)
        summary = rows(jobs.nightly_drops_load(spark, folder))
    stored = rows(Warehouse(spark).read("fact_orders"))
    rejects = rows(Warehouse(spark).read("drop_rejects"))
    # Once more: no new files, so no table and no snapshot is written.
    before = file_states(spark, Warehouse(spark).root)
    assert rows(jobs.nightly_drops_load(spark, folder)) == summary
    assert file_states(spark, Warehouse(spark).root) == before
    # All files in one merge give the same fact and rejects.
    assert rows(jobs.drops_upsert(spark, sf0001)) == stored == rows(jobs.drops_merged(spark, sf0001))
    assert sorted(rows(Warehouse(spark).read("drop_rejects")), key=str) == sorted(rejects, key=str)
    assert rows(Warehouse(spark).monthly_view()) == summary


def test_a_load_that_breaks_off_is_repeated_whole(spark, incoming, monkeypatch):
    folder, names, arrive = incoming
    half = len(names) // 2
    arrive(0, names[:half])
    jobs.nightly_drops_load(spark, folder)
    arrive(1, names[half:])
    write = Warehouse._write

    def broken(self, table, *args, **kwargs):
        if table == "fact_orders":
            raise OSError("storage is gone")
        write(self, table, *args, **kwargs)

    with monkeypatch.context() as m:
        m.setattr(Warehouse, "_write", broken)
        with pytest.raises(OSError):
            jobs.nightly_drops_load(spark, folder)
    jobs.nightly_drops_load(spark, folder)
    assert rows(Warehouse(spark).read("fact_orders")) == rows(jobs.drops_merged(spark, folder))
    rejects = rows(Warehouse(spark).read("drop_rejects").select("DropFile", "LineNo"))
    assert len(rejects) == len(set(rejects))


def test_only_a_refresh_removes_merged_drops(spark, sf0001):
    jobs.drops_upsert(spark, sf0001)
    count = lambda: Warehouse(spark).read("fact_orders").where("SourceSystem = 'DROPS'").count()
    merged = count()
    assert merged > 0
    plain = rows(jobs.gold_from_raw(spark, sf0001))
    assert rows(jobs.fact_orders(spark, sf0001)) == plain
    for job in (jobs.monthly_sales_summary, jobs.dim_customers, jobs.dim_employees, jobs.dim_products, jobs.silver_orders,
                jobs.run_gold_sql, jobs.dashboard_snapshot, jobs.land_bronze, jobs.ingest_order_drops, jobs.order_drops_stream,
                jobs.order_line_history, jobs.nightly_drops_load, jobs.drops_upsert):
        job(spark, sf0001)
        assert count() == merged, job.__name__
    jobs.warehouse_refresh_quarantine(spark, sf0001)
    assert count() == 0
