"""Stored refreshes: publish only clean loads, repeat safely, and account for every input row."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerlake.plans import jobs
from ledgerlake.plans.warehouse import GOLD_TABLES, SILVER_TABLES, Warehouse
from ledgerlake.sources.feeds import FEED_COLUMNS, feed_from_rows, feeds_from_frames, read_feeds

# A small clean load, made up for the test.
CLEAN = {
    "customer_feed": [(1, "Ann", "Lee", "Spain", "80"), (2, "Bo", "Kim", "USA", "50")],
    "employee_feed": [(10, "Eve", "Ng", "Sales", "1990-01-01", "F", "50000", None),
                      (11, "Al", "Ro", "Sales", "1985-05-05", "M", "40000.50", 10)],
    "product_feed": [(100, "Desk", "Furniture", "199.99"), (101, "Pen", "Office", "1.50")],
    "order_feed": [
        (1000, 100, 1, 11, "2024-03-01", "2024-03-05", "Shipped", "a", "b", "1", "199.99",
         "2024-03-01 10:00:00"),
        (1001, 101, 2, 10, "2024-04-01", "", "Processing", "a", "b", "2", "3.00",
         "2024-04-01 10:00:00")],
    "order_archive_feed": [
        (900, 100, 2, 11, "2021-06-01", "2021-06-02", "Delivered", "a", "b", "1", "150.00",
         "2021-06-01 09:00:00")],
}


def _feeds(spark, rows):
    return feeds_from_frames({n: feed_from_rows(spark, n, rows[n]) for n in FEED_COLUMNS})


def _snapshot(wh, drop_stamp=True):
    out = {}
    for t in SILVER_TABLES + GOLD_TABLES:
        df = wh.read(t)
        if drop_stamp:
            df = df.drop("loaded_at")
        out[t] = sorted(tuple(r) for r in df.collect())
    return out


def test_clean_refresh_publishes_and_repeats(spark, tmp_path):
    wh = Warehouse(spark, root=str(tmp_path / "wh"), database="refresh_clean")
    wh.create()
    assert wh.refresh(_feeds(spark, CLEAN), loaded_at=dt.datetime(2025, 1, 1)).count() == 0
    first = _snapshot(wh)
    assert len(first["fact_orders"]) == 3
    assert {r.OrderYear for r in wh.read("fact_orders").select("OrderYear").collect()} == {2021, 2024}
    view = sorted(tuple(r) for r in wh.monthly_view().collect())
    assert [(r[0], r[1], r[2]) for r in view] == [(2021, 6, 1), (2024, 3, 1), (2024, 4, 1)]
    assert wh.refresh(_feeds(spark, CLEAN), loaded_at=dt.datetime(2025, 1, 2)).count() == 0
    assert _snapshot(wh) == first
    stamps = {r.loaded_at for r in wh.read("fact_orders").select("loaded_at").distinct().collect()}
    assert stamps == {dt.datetime(2025, 1, 2)}


def test_failed_check_leaves_silver_and_gold_untouched(spark, tmp_path):
    wh = Warehouse(spark, root=str(tmp_path / "wh"), database="refresh_dirty")
    wh.create()
    wh.refresh(_feeds(spark, CLEAN), loaded_at=dt.datetime(2025, 1, 1))
    before = _snapshot(wh, drop_stamp=False)
    dirty = dict(CLEAN)
    # Customer 2 sent twice with different scores: a repeated key.
    dirty["customer_feed"] = CLEAN["customer_feed"] + [(2, "Bo", "Kim", "USA", "51")]
    failing = wh.refresh(_feeds(spark, dirty), loaded_at=dt.datetime(2025, 1, 3))
    assert ("primary_key", "silver_customers") in {(r.check, r.table_name) for r in failing.collect()}
    assert _snapshot(wh, drop_stamp=False) == before


def test_quarantine_accounts_for_every_distinct_input_row(spark, sf001, tmp_path):
    wh = Warehouse(spark, root=str(tmp_path / "wh"), database="refresh_quarantine")
    wh.create()
    rejected = wh.refresh_with_quarantine(read_feeds(spark, sf001))
    feeds = read_feeds(spark, sf001)
    per_feed = {r.source_table: r["count"] for r in rejected.groupBy("source_table").count().collect()}
    published = {
        "customer_feed": wh.read("dim_customers").count(),
        "employee_feed": wh.read("dim_employees").count(),
        "product_feed": wh.read("dim_products").count(),
        "order_feed": wh.read("fact_orders").where(F.col("SourceSystem") == "ORDERS").count(),
        "order_archive_feed": wh.read("fact_orders").where(F.col("SourceSystem") == "ARCHIVE").count(),
    }
    for name, df in feeds.by_name().items():
        assert df.distinct().count() == published[name] + per_feed.get(name, 0), name
    assert wh.read("silver_orders").count() == published["order_feed"] + published["order_archive_feed"]
    assert rejected.where(F.col("reason").isNull()).count() == 0


def test_bronze_lands_every_row_as_text(spark, sf0001):
    counts = {r.table_name: r.row_count for r in jobs.land_bronze(spark, sf0001).collect()}
    feeds = read_feeds(spark, sf0001)
    assert counts["bronze_orders"] == feeds.orders.count()
    assert counts["bronze_customers"] == feeds.customers.count()
    wh = Warehouse(spark)
    schema = wh.read("bronze_orders").schema
    assert all(f.dataType.simpleString() == "string" for f in schema.fields if f.name != "loaded_at")


def test_dashboard_snapshot_writes_every_dataset(spark, sf0001):
    from ledgerlake.plans.warehouse import DASHBOARD_DATASETS
    listing = {r.dataset: (r.path, r.row_count) for r in jobs.dashboard_snapshot(spark, sf0001).collect()}
    assert set(listing) == set(DASHBOARD_DATASETS)
    gold = jobs.report_gold(spark, sf0001)
    for name, build in DASHBOARD_DATASETS.items():
        path, count = listing[name]
        written = sorted(tuple(r) for r in spark.read.parquet(path).collect())
        assert count == len(written) == build(gold).count(), name
        assert written == sorted(tuple(r) for r in build(gold).collect()), name


def test_results_stay_readable_after_later_writes(spark, sf0001):
    landed, fact = jobs.land_bronze(spark, sf0001), jobs.fact_orders(spark, sf0001)
    failing = jobs.warehouse_refresh(spark, sf0001)
    before = fact.count()
    jobs.warehouse_refresh_quarantine(spark, sf0001)
    jobs.fact_orders(spark, sf0001)
    assert landed.count() == 5 and failing.count() > 0 and fact.count() == before


def test_questions_leave_merged_drops_and_the_session_alone(spark, sf001):
    merged = jobs.drops_upsert(spark, sf001).where("SourceSystem = 'DROPS'").count()
    assert merged > 0
    database = spark.catalog.currentDatabase()
    count = "SELECT count(*) AS n FROM fact_orders WHERE SourceSystem = 'DROPS'"
    assert jobs.run_gold_sql(spark, sf001, count).first().n == merged
    jobs.dashboard_snapshot(spark, sf001)
    assert jobs.run_gold_sql(spark, sf001, count).first().n == merged
    assert spark.catalog.currentDatabase() == database
    # The catalog's table shows the same rows, the years the merge left alone included.
    assert spark.table("ledgerlake.fact_orders").count() == Warehouse(spark).read("fact_orders").count()


def test_a_write_that_breaks_off_leaves_the_old_table(spark, tmp_path):
    wh = Warehouse(spark, root=str(tmp_path / "wh"), database="broken_write")
    wh.replace("silver_products", spark.range(3))
    (tmp_path / "wh" / "silver_products" / "99999999999999999999-half").mkdir()
    assert wh.read("silver_products").count() == 3


def test_rows_without_a_key_are_set_aside(spark, tmp_path):
    rows = dict(CLEAN)
    rows["customer_feed"] = CLEAN["customer_feed"] + [(None, "No", "Key", "Spain", "10")]
    rows["order_feed"] = CLEAN["order_feed"] + [(None, *CLEAN["order_feed"][0][1:])]
    wh = Warehouse(spark, root=str(tmp_path / "wh"), database="refresh_keyless")
    rejected = wh.refresh_with_quarantine(_feeds(spark, rows)).collect()
    assert sorted(tuple(r) for r in rejected) == [
        ("customer_feed", None, None, "missing_value"), ("order_feed", None, 100, "missing_value")]


def test_a_served_fact_is_published_without_a_copy(spark, sf0001, tmp_path):
    wh, gold = Warehouse(spark, str(tmp_path), "ledgerlake_served"), jobs.report_gold(spark, sf0001)
    wh.publish_gold(gold, "these feeds")
    (_, own), (folder, years) = wh._fact_folders()
    assert own == [] and folder == gold.fact_folder and years
    assert wh.read("fact_orders").exceptAll(gold.fact).isEmpty() and wh.read("fact_orders").count() == gold.fact.count()
    view = spark.table("ledgerlake_served.vw_monthly_sales_summary")
    assert sorted(map(tuple, view.collect())) == sorted(map(tuple, wh.monthly_view().collect()))
