"""The command line lists every job and runs one."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerlake.__main__ import job_arguments, job_names, main
from ledgerlake.plans import jobs


def test_lists_the_jobs(capsys):
    names = job_names()
    for expected in ("warehouse_refresh", "salesperson_yoy", "drops_upsert", "order_drops_stream"):
        assert expected in names
    assert "report_gold" not in names
    assert main(["list"]) == 0
    assert "business_kpis" in capsys.readouterr().out.split()


def test_runs_a_job_to_parquet(spark, sf0001, tmp_path):
    out = tmp_path / "years"
    assert main(["run", "order_years", sf0001, "--out", str(out)]) == 0
    years = [r.OrderYear for r in spark.read.parquet(str(out)).orderBy("OrderYear").collect()]
    assert years == sorted(years) and years


def test_job_parameters_are_typed_like_their_defaults():
    assert job_arguments(jobs.top_products, ["k=25"]) == {"k": 25}
    assert job_arguments(jobs.employee_ages, ["as_of=2025-06-30"]) == {"as_of": dt.date(2025, 6, 30)}
    assert job_arguments(jobs.salesperson_year_matrix, ["years=2023,2024", "dept=HR"]) == {"years": (2023, 2024), "dept": "HR"}
    with pytest.raises(SystemExit):
        job_arguments(jobs.dash_kpis, ["k=1"])
