"""Reading CSV exports and splitting raw drop-file lines, on rows made up for the test."""

from __future__ import annotations

import datetime as dt

from ledgerlake.operators.checks import check_types
from ledgerlake.sources.drops import DROP_LINE_SCHEMA, parse_drop_lines
from ledgerlake.sources.feeds import CSV_FILES, FEED_COLUMNS, read_csv_feeds

HEADERS = {name: ",".join(cols) for name, cols in FEED_COLUMNS.items()}


def _write_exports(folder, customer_lines):
    for name, file in CSV_FILES.items():
        body = customer_lines if name == "customer_feed" else []
        (folder / file).write_text("\n".join([HEADERS[name], *body]) + "\n", encoding="utf-8")


def test_csv_blanks_nulls_quotes_and_bad_lines(spark, tmp_path):
    # Invented customer export lines: a blank score, a \N country, a quoted
    # comma and quote, padding, a short line and a line with an extra field.
    lines = [
        "1,Ann,Lee,Spain,",
        '2,"Bo, ""Jr""",Kim,\\N,50',
        "3,,Ray, USA , 49 ",
        "4,short,row",
        "5,a,b,c,d,extra",
        "x7,Ida,Moe,Peru,10",
        "",
        '8,"\\N","two\nlines, one field","a ""b""",\\N',
        '9,5" pipe,\\n,C:\\N,""',
        "single",
    ]
    _write_exports(tmp_path, lines)
    feeds, rejected = read_csv_feeds(spark, str(tmp_path))
    rows = sorted((tuple(r) for r in feeds.customers.collect()), key=lambda r: r[0])
    assert rows == [
        ("1", "Ann", "Lee", "Spain", ""),
        ("2", 'Bo, "Jr"', "Kim", None, "50"),
        ("3", "", "Ray", " USA ", " 49 "),
        ("8", "\\N", "two\nlines, one field", 'a "b"', None),
        ("9", '5" pipe', "\\n", "C:\\N", ""),
        ("x7", "Ida", "Moe", "Peru", "10"),
    ]
    bad = sorted(r.line for r in rejected.collect())
    assert bad == ["4,short,row", "5,a,b,c,d,extra", "single"]
    assert feeds.orders.count() == 0


def _drop_rows(spark, lines, file="incoming/orders_20250701_s001.csv"):
    arrived = dt.datetime(2025, 7, 2, 6, 0, 0)
    rows = [(file, i + 1, arrived, text) for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, DROP_LINE_SCHEMA)


def test_drop_lines_split_into_fields(spark):
    header = ("OrderID,ProductID,CustomerID,SalesPersonID,OrderDate,ShipDate,OrderStatus,"
              "ShipAddress,BillAddress,Quantity,Sales,CreationTime")
    # Invented drop-file lines covering quoting, nulls, blanks and bad shapes.
    lines = [
        header,
        '10,20,30,40,2025-07-01,\\N,Processing,"1 Main St, Springfield","He said ""hi""",2,19.99,'
        '2025-07-01 10:00:00\r',
        "11,21,31,41,2025-07-01,,Processing,,,1,5.00,2025-07-01 11:00:00",
        "",
        "\r",
        "12,22,32,42,2025-07-01,,Processing,a,b",
        "13,23,33,43,2025-07-01,,Processing,a,b,1,1.00,2025-07-01 12:00:00,extra",
        '14,24,34,44,2025-07-01,,Processing,"\\N",b,1,1.00,2025-07-01 12:00:00',
    ]
    rows, rejects = parse_drop_lines(_drop_rows(spark, lines))
    got = {r.LineNo: r for r in rows.collect()}
    assert sorted(got) == [2, 3, 8]
    first = got[2]
    assert first.ShipDate is None
    assert first.ShipAddress == "1 Main St, Springfield"
    assert first.BillAddress == 'He said "hi"'
    assert first.CreationTime == "2025-07-01 10:00:00"
    second = got[3]
    assert (second.ShipDate, second.ShipAddress, second.BillAddress) == ("", "", "")
    assert got[8].ShipAddress == "\\N"
    bad = {(r.LineNo, r.Line) for r in rejects.collect()}
    assert {n for n, _ in bad} == {6, 7}


def test_ids_that_are_no_numbers_reach_bronze_and_the_checks(spark, tmp_path):
    # A made-up export with one junk customer id.
    _write_exports(tmp_path, ["1,Ann,Lee,Spain,5", "x7,Ida,Moe,Peru,10"])
    feeds, _ = read_csv_feeds(spark, str(tmp_path))
    found = {(r.table_name, r.column_name): r.violations for r in check_types(feeds).collect()}
    assert found[("customer_feed", "CustomerID")] == 1
