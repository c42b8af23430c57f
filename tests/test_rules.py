"""Edge cases of the typing rules and report semantics, on rows made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlake.functions import parsing as P
from ledgerlake.operators import silver as S
from ledgerlake.operators.gold import build_gold, completed_years
from ledgerlake.plans import dashboard as D
from ledgerlake.plans import reports as R
from ledgerlake.sources.feeds import FEED_COLUMNS, feed_from_rows, feeds_from_frames


def _one(spark, col, value):
    return spark.createDataFrame([(value,)], "v string").select(col(F.col("v")).alias("x")).first().x


def test_typing_rules(spark):
    assert _one(spark, P.parse_int, " 49 ") == 49
    for bad in ("abc", "79.5", "1e2", "", None, "99999999999"):
        assert _one(spark, P.parse_int, bad) is None
    assert _one(spark, P.parse_int, "-5") == -5
    assert _one(spark, P.parse_money, "1.005") == Decimal("1.01")
    assert _one(spark, P.parse_money, "-2.5") == Decimal("-2.50")
    for bad in ("12,50", "99999999999", "1.2e5", "n/a", "12.3.4", "1,299.00"):
        assert _one(spark, P.parse_money, bad) is None
    assert _one(spark, P.parse_date, " 2000-02-29 ") == dt.date(2000, 2, 29)
    assert _one(spark, P.parse_date, "1990-5-4") == dt.date(1990, 5, 4)
    for bad in ("2001-02-30", "1990/05/04", "1988-4-31", "2024-01-01T00:00"):
        assert _one(spark, P.parse_date, bad) is None
    assert _one(spark, P.parse_datetime, "2024-1-5 1:2:3") == dt.datetime(2024, 1, 5, 1, 2, 3)
    for bad in ("2024-01-01 10:20:60", "2024-01-01 24:00:00", "2024-01-01", "2024-01-01 10:20:5.5"):
        assert _one(spark, P.parse_datetime, bad) is None


def test_lenient_scores_default_junk_to_zero(spark):
    for raw, want in ((" 49 ", 49), ("79.5", 79), ("1e2", 100), ("abc", 0), ("", 0), (None, 0), ("-5", -5)):
        assert _one(spark, P.parse_int_lenient, raw) == want, raw
    feed = feed_from_rows(spark, "customer_feed", [(1, "A", "B", "Peru", "79.5"), (2, "C", "D", "Peru", "abc")])
    strict = {r.CustomerID: r.Score for r in S.silver_customers(feed).collect()}
    lenient = {r.CustomerID: r.Score for r in S.silver_customers(feed, lenient_scores=True).collect()}
    assert strict == {1: None, 2: None} and lenient == {1: 79, 2: 0}


def test_completed_years_on_leap_birthdays(spark):
    df = spark.createDataFrame([(dt.date(2000, 2, 29),)], "b date")
    assert df.select(completed_years("b", dt.date(2001, 2, 28)).alias("a")).first().a == 0
    assert df.select(completed_years("b", dt.date(2001, 3, 1)).alias("a")).first().a == 1
    assert df.select(completed_years("b", dt.date(2004, 2, 29)).alias("a")).first().a == 4


def _order(oid, pid, cust, rep, day, sales, qty="1"):
    return (oid, pid, cust, rep, day, "", "Pending", "a", "b", qty, sales, f"{day} 08:00:00")


# A made-up load: score boundaries, a gap month, a rep whose previous year
# lost money, and a rep whose previous year summed to zero.
ROWS = {
    "customer_feed": [(1, "A", "One", "Spain", "80"), (2, "B", "Two", "Spain", "79"),
                      (3, "C", "Three", "USA", "50"), (4, "D", "Four", "USA", "49"),
                      (5, "E", "Five", "USA", " "), (6, "F", "Six", "USA", "79")],
    "employee_feed": [(10, "Rep", "A", "Sales", "1990-01-01", "F", "100", None),
                      (11, "Rep", "B", " sales ", "1990-01-01", "M", "100", 10),
                      (12, "Eng", "C", "Engineering", "1990-01-01", "M", "100", 10)],
    "product_feed": [(100, "Desk", "Furniture", "10.00"), (101, "Pen", "Office", "1.00")],
    "order_feed": [
        _order(1, 100, 1, 10, "2023-01-10", "-100.00"),
        _order(2, 100, 2, 10, "2023-03-10", "0.00"),
        _order(3, 100, 3, 10, "2024-02-10", "50.00"),
        _order(4, 101, 1, 11, "2022-05-01", "10.00"),
        _order(5, 101, 2, 11, "2022-06-01", "-10.00"),
        _order(6, 101, 3, 11, "2024-01-01", "7.00"),
        _order(7, 101, 4, 12, "2024-01-02", "1.00"),
    ],
    "order_archive_feed": [],
}


def _gold(spark):
    feeds = feeds_from_frames({n: feed_from_rows(spark, n, ROWS[n]) for n in FEED_COLUMNS})
    return build_gold(feeds)


def test_segments_follow_score_thresholds(spark):
    gold = _gold(spark)
    seg = {r.CustomerID: r.CustomerValueSegment for r in gold.customers.collect()}
    assert seg == {1: "High", 2: "Medium", 3: "Medium", 4: "Low", 5: "Low", 6: "Medium"}


def test_rank_in_segment_shares_ties_and_leaves_gaps(spark):
    ranks = {r.CustomerID: r.RankWithinSegment for r in R.customer_rank_in_segment(_gold(spark)).collect()}
    assert ranks[2] == ranks[6] == 1 and ranks[3] == 3
    assert ranks[1] == 1 and ranks[4] == 1 and ranks[5] == 2


def test_year_over_year_uses_previous_active_year(spark):
    rows = {(r.SalesPersonID, r.CurrentYear): r for r in R.salesperson_yoy(_gold(spark)).collect()}
    assert 12 not in {k[0] for k in rows}
    first = rows[(10, 2023)]
    assert first.PreviousYear is None and first.SalesChange == Decimal("-100.00")
    assert first.YoYChangePct is None
    after_loss = rows[(10, 2024)]
    assert after_loss.PreviousYear == 2023 and after_loss.PreviousYearSales == Decimal("-100.00")
    assert after_loss.SalesChange == Decimal("150.00") and after_loss.YoYChangePct == Decimal("-150.00")
    after_zero = rows[(11, 2024)]
    assert after_zero.PreviousYear == 2022 and after_zero.PreviousYearSales == Decimal("0.00")
    assert after_zero.YoYChangePct is None and after_zero.SalesChange == Decimal("7.00")
    dash = {(r.sales_person, r.OrderYear): r.yoy_change_pct for r in D.dash_yoy_change(_gold(spark)).collect()}
    assert dash[("Rep A", 2024)] is None


def test_moving_average_and_running_total_skip_gaps(spark):
    gold = _gold(spark)
    ma = [(r.YearMonth, r.MovingAvg3MonthSales) for r in R.moving_average_sales(gold).collect()]
    assert [m for m, _ in ma] == ["2022-05", "2022-06", "2023-01", "2023-03", "2024-01", "2024-02"]
    # 2023-03 averages itself with the two previous months that had sales.
    assert dict(ma)["2023-03"] == Decimal("-36.67")  # (-10 - 100 + 0) / 3
    rt = {r.YearMonth: r.RunningTotalSalesByYear for r in R.running_total_by_year(gold).collect()}
    assert rt["2024-01"] == Decimal("8.00") and rt["2024-02"] == Decimal("58.00")
    assert rt["2023-03"] == Decimal("-100.00")
