"""One text file for each input, read by several tasks."""

import os

import pytest

from salesmart import jobs
from salesmart.sources.lines import read_dataset_lines
from tests.helpers import write_file

# Made up for the test.
HEADERS = [f"B-{i},0{i % 9 + 1}-04-2018,Ann,Goa,Panaji" for i in range(50)]
DETAILS = [f"B-{i % 60},{i}.50,1,1,Toys,{'C' * (i % 70)}ars" if i % 17 else "" for i in range(5000)]


@pytest.fixture()
def folder(scratch):
    write_file(scratch, "list_of_orders.csv", ["title", *HEADERS])
    write_file(scratch, "order_details.csv", ["title", *DETAILS], "\r\n")
    write_file(scratch, "sales_target.csv", ["title", "Apr-18,Toys,100"])
    return scratch


def test_lines_keep_their_numbers_across_tasks(spark, folder):
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "20000")
    try:
        lines = read_dataset_lines(spark, folder, "order_details")
        assert lines.rdd.getNumPartitions() > 3
        rows = sorted((r["line_no"], r["line"]) for r in lines.collect())
    finally:
        spark.conf.set(setting, before)
    assert rows == list(enumerate(["title", *DETAILS], 1))


def test_reports_and_file_reports(spark, folder):
    valid = sum(bool(line) for line in DETAILS)
    totals = jobs.order_totals(spark, folder).collect()
    assert sum(r["lines"] for r in totals) == valid
    assert sum(r["has_header"] for r in totals) == 50
    report = {r["file_name"]: r for r in jobs.file_quality_report(spark, folder).collect()}
    assert set(report) == {"list_of_orders.csv", "order_details.csv", "sales_target.csv"}
    assert jobs.arrival_lag_by_month(spark, folder).count() == 1
    os.utime(f"{folder}/list_of_orders.csv", (2_000_000_000, 2_000_000_000))
    assert jobs.lines_before_header(spark, folder).count() == 50
