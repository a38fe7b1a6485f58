"""Orders whose lines were all rejected, and year-to-date sales against target, on hand-built input."""

import pytest

from salesmart import jobs
from tests.helpers import write_file, write_landing

# Made up for the test: headers, order lines in two files, and monthly targets.
HEADERS = [
    "B-1,01-04-2018,Ann,Goa,Panaji",
    "B-2,02-05-2018,Bo,Goa,Panaji",
    "B-3,03-06-2018,Cy,Goa,Panaji",
    "B-5,09-05-2018,Di,Goa,Panaji",
    "B-6,15-01-2019,Ed,Goa,Panaji",
]
DETAILS = [
    "B-1,10,1,1,Toys,Cars",
    "B-1,x,1,1,Toys,Cars",  # B-1 also has a valid line: not listed
    "B-2,1,1,1.5,Toys,Cars",  # quantity 1.5 is not an integer
    "B-2,1,1",  # short row
    "",  # a blank line names no order
    ",1,1,1,Toys,Cars",  # an empty order id names no order
    "B-3,5,1,1,Books,Maps",
    "B-4,5,1,1,Books,",  # no header and no valid line
    "B-5,4,1,1,Toys,Cars",  # May 2018 has no Toys target
    "B-6,2,0,1,Toys,Cars",  # a new year starts the running totals again
]
SECOND_FILE = ["Order ID,Amount,Profit,Quantity,Category,Sub-Category", "B-2,,1,1,Toys,Cars"]
TARGETS = ["Apr-18,Toys,100", "Jun-18,Books,20", "Jan-19,Toys,10"]


@pytest.fixture()
def landing(scratch):
    folder = write_landing(f"{scratch}/in", HEADERS, DETAILS, TARGETS)
    write_file(folder, "order_details/2018/04/03/od-2.csv", SECOND_FILE)
    return folder


def test_rejected_order_ids(spark, landing):
    rows = {r["order_id"]: r.asDict() for r in jobs.rejected_order_ids(spark, landing).collect()}
    assert set(rows) == {"B-2", "B-4"}
    assert rows["B-2"] == {
        "order_id": "B-2",
        "rejected_lines": 3,
        "reasons": ["bad_number", "short_row"],
        "files": 2,
        "has_valid_header": True,
    }
    assert rows["B-4"]["reasons"] == ["empty_field"]
    assert rows["B-4"]["has_valid_header"] is False


def test_category_sales_vs_target_ytd(spark, landing):
    result = jobs.category_sales_vs_target_ytd(spark, landing).collect()
    rows = sorted(
        (r["category"], r["year"], r["order_period"], r["sales"], r["target"], r["ytd_sales"], r["ytd_target"])
        for r in result
    )
    assert rows == [
        ("Books", 2018, "2018-06", 5.0, 20.0, 5.0, 20.0),
        ("Toys", 2018, "2018-04", 10.0, 100.0, 10.0, 100.0),
        ("Toys", 2018, "2018-05", 4.0, None, 14.0, 100.0),
        ("Toys", 2019, "2019-01", 2.0, 10.0, 2.0, 10.0),
    ]
    may = next(r for r in result if r["order_period"] == "2018-05")
    assert may["ytd_attainment"] == pytest.approx(0.14)
