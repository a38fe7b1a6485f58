"""Reports held against results worked out by hand."""

import math

import pytest

from salesmart import jobs
from salesmart.plans import sales
from tests.helpers import write_landing

# Made up for the test. B-1 has two headers and May two target labels, so each of its lines counts four times.
HEADERS = [
    "B-1,01-05-2018,Ann,Goa,Panaji", "B-1,01-05-2018,Ann,Goa,Margao", "B-2,31-12-2018,Bo,Goa,Panaji", "B-3,01-01-2019,Bo,Kerala,Kochi",
    "B-4,05-03-2019,Cy,Kerala,Kochi", "B-5,06-03-2019,Ann,Assam,Dispur",
]
DETAILS = [
    "B-1,10,1,1,Toys,Cars", "B-1,5,1,2,Toys,Dolls", "B-2,20,2,1,Books,Maps", "B-3,30,3,1,Books,Maps", "B-4,40,4,1,Books,Maps",
    "B-5,10.1,0,1,Toys,Cars", "B-5,20.2,0,1,Books,Maps", "B-5,-30.3,0,1,Games,Cards", "B-9,7,1,1,Toys,Cars",
]
TARGETS = ["May-18,Toys,100", "MAY-18,Toys,200"]


@pytest.fixture()
def folder(scratch):
    return write_landing(f"{scratch}/in", HEADERS, DETAILS, TARGETS)


def test_order_totals(spark, folder):
    rows = {r["order_id"]: tuple(r)[1:] for r in jobs.order_totals(spark, folder).collect()}
    assert rows["B-1"] == (8, 60.0, 8.0, 12, True)
    assert rows["B-9"] == (1, 7.0, 1.0, 1, False)


def test_monthly_sales(spark, folder):
    rows = {r["order_period"]: (r["lines"], r["orders"], r["sales"]) for r in jobs.monthly_sales(spark, folder).collect()}
    assert rows == {"2018-05": (8, 1, 60.0), "2018-12": (1, 1, 20.0), "2019-01": (1, 1, 30.0), "2019-03": (4, 2, 40.0), None: (1, 1, 7.0)}


def test_growth_needs_the_month_before(spark, folder):
    rows = {(r["category"], r["order_period"]): (r["prev_sales"], r["growth"]) for r in jobs.month_over_month_growth(spark, folder).collect()}
    assert rows["Books", "2018-12"] == (None, None)
    assert rows["Books", "2019-01"] == (20.0, 0.5)
    assert rows["Books", "2019-03"] == (None, None)


def test_new_and_returning_customers(spark, folder):
    rows = {r["order_period"]: tuple(r)[1:] for r in jobs.new_vs_returning_customers(spark, folder).collect()}
    assert rows == {"2018-05": (1, 1, 0), "2018-12": (1, 1, 0), "2019-01": (1, 0, 1), "2019-03": (2, 1, 1)}


def test_shares_are_null_when_sales_cancel_out(spark, folder):
    rows = jobs.category_share_by_state(spark, folder).where("state = 'Assam'").collect()
    assert len(rows) == 3 and all(r["share"] is None for r in rows)


def test_small_amounts_and_nan_are_not_lost(spark, scratch):
    details = ["B-1,4e-7,-4e-7,1,Toys,Cars", "B-1,4e-7,0,1,Toys,Cars", "B-2,nan,1,1,Toys,Cars", "B-2,1,1,1,Toys,Dolls"]
    folder = write_landing(f"{scratch}/small", HEADERS[2:3], details, TARGETS)
    totals = {r["order_id"]: r for r in jobs.order_totals(spark, folder).collect()}
    assert totals["B-1"]["sales"] == pytest.approx(8e-7) and math.isnan(totals["B-2"]["sales"])
    assert [r["order_id"] for r in jobs.loss_making_orders(spark, folder).collect()] == ["B-1"]


def test_ties_for_the_last_place_all_stay(spark):
    totals = spark.createDataFrame([("a", 9.0, 5), *[(f"t{i}", 7.0, 3) for i in range(6)], ("z", 1.0, 1)], "order_id string, sales double, lines long")
    by_sales = sales.top_orders_by_sales(totals, 3).collect()
    by_lines = sales.largest_orders_by_lines(totals, 3).collect()
    for rows in (by_sales, by_lines):
        assert sorted((r["rank"], r["order_id"]) for r in rows) == [(1, "a"), *((2, f"t{i}") for i in range(6))]
    assert {r["order_id"]: r["share"] for r in by_lines}["a"] == 5 / 24
    assert len(sales.largest_orders_by_lines(totals, 1).collect()) == 1
