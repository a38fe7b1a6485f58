"""Text folders read back exactly as the line tables they came from."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from salesmart import jobs
from salesmart.plans.inputs import SalesInputs
from salesmart.testing import diff
from tests.helpers import write_file


def _write_as_files(source: str, root: str) -> None:
    """Write each file of the line tables with its own line end (small tables only)."""
    ends = {
        r["file_name"]: ("\r\n" if r["line_end"] == "CRLF" else "\n")
        for r in pq.read_table(os.path.join(source, "landing_files.parquet")).to_pylist()
    }
    for table in ("header_lines", "detail_lines", "target_lines"):
        files = {}
        for r in pq.read_table(os.path.join(source, f"{table}.parquet")).to_pylist():
            files.setdefault(r["file_name"], []).append((r["line_no"], r["line"]))
        for name, lines in files.items():
            write_file(root, name, [line for _, line in sorted(lines)], ends[name])


def test_text_folder_equals_line_tables(spark, data_dir, scratch):
    source = f"{data_dir}/sf0.001"
    _write_as_files(source, scratch)
    from_text = jobs.input_lines(spark, scratch)
    from_tables = jobs.input_lines(spark, source)
    assert diff(from_text.collect(), from_tables.collect(), digits=17) == ([], [])
    assert diff(jobs.fact(spark, scratch).collect(), jobs.fact(spark, source).collect(), digits=17) == ([], [])


def test_cogroup_against_plain_grouping(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    got = {r["order_id"]: r for r in jobs.cogroup_orders_details(spark, folder).collect()}
    headers, lines = {}, {}
    inputs_h = SalesInputs.from_folder(spark, folder).valid_orders.select(
        "order_id", F.struct(F.col("order_date_text").alias("order_date"), "customer_name", "state", "city").alias("h")
    )
    for r in inputs_h.collect():
        headers.setdefault(r["order_id"], []).append(tuple(r["h"]))
    for r in jobs.valid_order_lines(spark, folder).collect():
        lines.setdefault(r["order_id"], []).append((r["amount"], r["profit"], r["quantity"], r["category"], r["sub_category"]))
    assert set(got) == set(headers) | set(lines)
    for order_id, row in got.items():
        assert diff([tuple(h) for h in row["headers"]], headers.get(order_id, []), digits=17) == ([], [])
        assert diff([tuple(x) for x in row["lines"]], lines.get(order_id, []), digits=17) == ([], [])


def test_report_pages_agree_with_reports(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    pages = jobs.report_pages(spark, folder)
    totals = {r["measure"]: r["value"] for r in pages.where(F.col("panel") == "totals").collect()}
    monthly = jobs.monthly_sales(spark, folder).collect()
    assert totals["orders"] == jobs.fact(spark, folder).select("order_id").distinct().count()
    assert abs(totals["sales"] - sum(r["sales"] for r in monthly)) < 1e-6 * max(1.0, abs(totals["sales"]))
    targets = pages.where((F.col("page") == 2) & (F.col("measure") == "target")).count()
    svt = jobs.sales_vs_target(spark, folder).where(F.col("order_period").isNotNull()).count()
    assert targets == svt
    assert {r["panel"] for r in pages.select("panel").distinct().collect()} == {
        "totals", "by_category", "by_state", "monthly_profit", "top_customers", "category_target"
    }
