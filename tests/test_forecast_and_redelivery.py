"""Sales forecasts on made-up series, and files delivered again under another name."""

import os

import pytest
from pyspark.sql import functions as F

from salesmart import jobs
from salesmart.plans.forecast import category_sales_forecast
from tests.helpers import write_file

SEASONS = [1, 1, 1, 1, 1, 1, 1, 1, 1, 1, 2, 3]


def _monthly(spark, last_year):
    rows = []
    for month in range(60):
        period, season = f"{2015 + month // 12}-{month % 12 + 1:02}", SEASONS[month % 12]
        scale = last_year if month >= 48 else 1
        rows.append((period, "steady", 100.0 * season * scale))
        if month >= 42:
            rows.append((period, "new", 50.0 * scale))
    rows += [("2015-02", "odd", float("nan")), ("2015-03", "odd", 5.0), ("2019-01", "late", 1.0), (None, "steady", 9.0)]
    rows = [(p, c, 90_000.0 if (p, c) == ("2017-06", "steady") else v) for p, c, v in rows]  # one bulk order
    return spark.createDataFrame(rows, "order_period string, category string, sales double")


def test_forecast_learns_from_earlier_months_only(spark):
    targets = spark.createDataFrame([("2019-12", "steady", 7.0), ("2019-12", "steady", 8.0)], "sales_target_period string, category string, target double")
    rows = {}
    for last_year in (1, 5):
        found = category_sales_forecast(_monthly(spark, last_year), targets).collect()
        rows[last_year] = {(r["category"], r["order_period"]): r for r in found}
        assert len(found) == 36
    assert {k: r["forecast"] for k, r in rows[1].items()} == {k: r["forecast"] for k, r in rows[5].items()}
    for (category, period), r in rows[1].items():
        expected = {"steady": 100.0 * SEASONS[int(period[5:]) - 1], "new": 50.0, "odd": 0.0}[category]
        assert r["forecast"] == pytest.approx(expected) and r["sales"] == (0.0 if category == "odd" else expected)
        assert r["target"] == (8.0 if (category, period) == ("steady", "2019-12") else None)
    assert category_sales_forecast(_monthly(spark, 1).limit(0), targets).count() == 0


def test_redelivered_files(spark, scratch):
    write_file(scratch, "list_of_orders/1.csv", ["title", "B-1,01-04-2018,Ann,Goa,Panaji"])
    write_file(scratch, "sales_target/1.csv", ["title", "Apr-18,Toys,100"])
    # Made up for the test: files 2 and 4 are copies of 3, the others only look alike.
    lines = ["B-1,10,1,1,Toys,Cars", "B-1,10,1,1,Toys,Cars", "", "B-1,x,1,1,Toys,Cars"]
    files = {1: lines[:3], 2: lines, 3: lines, 4: lines, 5: [lines[2], *lines[:2], lines[3]], 6: [], 7: []}
    for number, content in files.items():
        path = write_file(scratch, f"order_details/{number}.csv", [f"title {number}", *content], "\r\n" if number % 2 else "\n")
        stamp = 1_600_000_000 - (number == 3)
        os.utime(path, (stamp, stamp))
    rows = jobs.redelivered_files(spark, scratch).orderBy("file_name").drop("arrived_at").collect()
    assert [tuple(r) for r in rows] == [
        (f"order_details/{n}.csv", "order_details", "order_details/3.csv", 4, 2, 20.0) for n in (2, 4)
    ]
