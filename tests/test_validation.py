"""Validation laws and first-reason order on small made-up landing folders."""

from pyspark.sql import functions as F

from salesmart import jobs
from salesmart.plans.inputs import SalesInputs
from salesmart.schemas import DATASETS
from tests.helpers import write_landing

# Made up for the test: one line per defect, plus good lines.
HEADERS = [
    "B-1,01-04-2018,Ann Lee,Kerala ,Kochi",
    "B-1,01-04-2018,Ann Lee,Kerala ,Kochi",  # repeated header: doubles the fact rows of B-1
    "B-2,1-4-2018,\"Lee, Ann\",Goa,Panaji",  # quoted comma shifts the fields; still five fields
    "",
    " \t ",
    ",,,,",
    "B-3,31-02-2018,Bo,Goa,Panaji",
    "B-4,2018-04-01,Bo,Goa,Panaji",
    "B-5,01-04-2018,Bo",
    "B-6,01-04-2018,Bo,Goa, ,extra",
    "B-7,01-04-2018,,Goa,Panaji",
]
DETAILS = [
    "B-1,100.00,10,2,Toys,Cars",
    "B-1,50,-5,1,Toys,Cars",
    "B-2,nan,1,1,Toys,Dolls",
    "B-9,10,1,1,Toys,Dolls",  # no header anywhere
    "",
    "B-1,n/a,1,1,Toys,Cars",
    "B-1,1,1,3.0,Toys,Cars",
    "B-1,1,1,1,Toys",
    ",1,1,1,Toys,Cars",
    "B-1,1,1,1,Grocery,Rice",
    "B-1,1,1,1,toys,Cars,extra",
]
TARGETS = [
    "Apr-18,Toys,1000",
    "APR-18,Toys,2000",
    "Apr-18,Toys,1500",  # later revision of Apr-18/Toys
    ",,",
    "Apr-18,,5",
    "September-18,Toys,5",
    "Apr-18,Toys",
    "May-18,Toys,n/a",
]


def _landing(scratch):
    return write_landing(scratch, HEADERS, DETAILS, TARGETS)


def test_reasons_in_order(spark, scratch):
    folder = _landing(scratch)
    got = {(r["dataset"], r["raw_line"]): r["reason"] for r in jobs.rejected_rows(spark, folder).collect()}
    assert got[("list_of_orders", "")] == "blank_line"
    assert got[("list_of_orders", " \t ")] == "blank_line"
    assert got[("list_of_orders", ",,,,")] == "empty_field"
    assert got[("list_of_orders", "B-3,31-02-2018,Bo,Goa,Panaji")] == "bad_date"
    assert got[("list_of_orders", "B-4,2018-04-01,Bo,Goa,Panaji")] == "bad_date"
    assert got[("list_of_orders", "B-5,01-04-2018,Bo")] == "short_row"
    assert got[("list_of_orders", "B-7,01-04-2018,,Goa,Panaji")] == "empty_field"
    assert got[("order_details", "")] == "blank_line"
    assert got[("order_details", "B-1,n/a,1,1,Toys,Cars")] == "bad_number"
    assert got[("order_details", "B-1,1,1,3.0,Toys,Cars")] == "bad_number"
    assert got[("order_details", "B-1,1,1,1,Toys")] == "short_row"
    assert got[("order_details", ",1,1,1,Toys,Cars")] == "empty_field"
    assert got[("sales_target", ",,")] == "bad_number"
    assert got[("sales_target", "Apr-18,,5")] == "empty_field"
    assert got[("sales_target", "September-18,Toys,5")] == "bad_date"
    assert got[("sales_target", "Apr-18,Toys")] == "short_row"
    assert got[("sales_target", "May-18,Toys,n/a")] == "bad_number"
    assert ("list_of_orders", "B-6,01-04-2018,Bo,Goa, ,extra") not in got


def test_valid_plus_rejected_equals_input(spark, scratch):
    inputs = SalesInputs.from_folder(spark, _landing(scratch))
    rejected = inputs.rejected.groupBy("dataset").count().collect()
    rejected = {r["dataset"]: r["count"] for r in rejected}
    valid = {
        "list_of_orders": inputs.valid_orders.count(),
        "order_details": inputs.valid_details.count(),
        "sales_target": inputs.valid_targets.count(),
    }
    for d in DATASETS:
        assert valid[d] + rejected.get(d, 0) == inputs.lines(d).count()


def test_title_lines_skipped_and_line_numbers(spark, scratch):
    folder = _landing(scratch)
    lines = jobs.input_lines(spark, folder)
    assert lines.count() == len(HEADERS) + len(DETAILS) + len(TARGETS)
    first = lines.where(F.col("dataset") == "order_details").orderBy("line_no").first()
    assert first["line_no"] == 2 and first["line"] == DETAILS[0]


def test_fact_rows(spark, scratch):
    rows = jobs.fact(spark, _landing(scratch)).collect()
    by_line = {}
    for r in rows:
        by_line.setdefault((r["order_id"], r["amount"], r["category"]), []).append(r)
    # Two header copies x two target labels (Apr-18 and APR-18) for the same period.
    cars = by_line[("B-1", 100.0, "Toys")]
    assert len(cars) == 4
    assert sorted((r["month_of_order_date"], r["target"]) for r in cars) == [
        ("APR-18", 2000.0), ("APR-18", 2000.0), ("Apr-18", 1500.0), ("Apr-18", 1500.0)
    ]
    assert all(r["state"] == "Kerala " and r["order_period"] == "2018-04" for r in cars)
    orphan = by_line[("B-9", 10.0, "Toys")]
    assert len(orphan) == 1 and orphan[0]["order_date"] is None and orphan[0]["target"] is None
    grocery = by_line[("B-1", 1.0, "Grocery")]
    assert len(grocery) == 2 and all(r["target"] is None for r in grocery)
    lower = by_line[("B-1", 1.0, "toys")]
    assert all(r["target"] is None for r in lower)
