"""The stream that joins lines with what had landed by their own arrival, however files are batched."""

import os

import pytest

from salesmart.streaming.as_of import with_headers_as_of
from tests.helpers import write_file

# Made up for the test: (time of arrival, file, lines).
FILES = [
    (1, "list_of_orders/1.csv", ["B-1,01-04-2018,Ann,Goa,Panaji"]),
    (1, "sales_target/1.csv", ["Apr-18,Toys,100", "APR-18,Toys,70"]),
    (2, "order_details/1.csv", ["B-1,1,1,1,Toys,Cars", "B-2,2,1,1,Toys,Cars", "B-1,x,1,1,Toys,Cars"]),
    (3, "order_details/2.csv", ["B-2,3,1,1,Toys,Cars"]),
    (3, "list_of_orders/2.csv", ["B-2,02-04-2018,Bo,Goa,Panaji"]),  # arrives with the file before it
    (4, "sales_target/2.csv", ["", "", "Apr-18,Toys,120"]),
    (5, "order_details/3.csv", ["B-1,4,1,1,Toys,Cars"]),
    (6, "list_of_orders/3.csv", ["B-1,03-04-2018,Ann,Goa,Panaji"]),
    (7, "order_details/4.csv", ["B-1,5,1,1,Toys,Cars"]),
]
# amount, order date, target
EXPECTED = [
    (1.0, "2018-04-01", 70.0), (1.0, "2018-04-01", 100.0), (2.0, "None", None), (3.0, "2018-04-02", 70.0), (3.0, "2018-04-02", 100.0),
    (4.0, "2018-04-01", 70.0), (4.0, "2018-04-01", 120.0),
    (5.0, "2018-04-01", 70.0), (5.0, "2018-04-01", 120.0), (5.0, "2018-04-03", 70.0), (5.0, "2018-04-03", 120.0),
]


def _land(root, files):
    for at, name, lines in files:
        stamp = 1_600_000_000 + at
        os.utime(write_file(root, name, ["title", *lines]), (stamp, stamp))


def test_lines_are_not_sorted_for_their_headers(spark):
    lines = spark.createDataFrame([], "order_id string, arrived_at timestamp")
    headers = spark.createDataFrame(
        [], "order_id string, arrived_at timestamp, order_date date, customer_name string, state string, city string, order_period string"
    )
    plan = with_headers_as_of(lines, headers)._jdf.queryExecution().sparkPlan().toString()
    assert "ShuffledHashJoin" in plan
