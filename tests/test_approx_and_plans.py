"""Approximate reports stay inside their error bounds; plans stay on the JVM."""

import math

from pyspark.sql import functions as F

from salesmart import jobs
from salesmart.testing import diff


def test_approx_distinct_customers_within_ten_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    approx = {r["order_period"]: r for r in jobs.approx_distinct_customers_by_month(spark, folder).collect()}
    fact = jobs.fact(spark, folder).where(F.col("order_period").isNotNull())
    exact = fact.groupBy("order_period").agg(
        F.count_distinct("customer_name").alias("c"), F.count_distinct("order_id").alias("o")
    ).collect()
    assert len(approx) == len(exact)
    for r in exact:
        got = approx[r["order_period"]]
        assert abs(got["customers"] - r["c"]) <= 0.1 * r["c"]
        assert got["orders"] == r["o"]


def test_approx_quantiles_rank_within_one_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    got = {r["category"]: r for r in jobs.approx_amount_quantiles_by_category(spark, folder).collect()}
    fact = jobs.fact(spark, folder).where(~F.isnan("amount"))
    amounts = {}
    for r in fact.select("category", "amount").collect():
        amounts.setdefault(r["category"], []).append(r["amount"])
    assert set(got) == set(amounts)
    for category, values in amounts.items():
        values.sort()
        n = len(values)
        assert got[category]["n"] == n
        for q, col in ((0.5, "median_amount"), (0.9, "p90_amount")):
            target = math.ceil(q * n)
            value = got[category][col]
            assert value in values
            lo = values.index(value) + 1
            hi = n - values[::-1].index(value)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_target_join_is_broadcast_and_no_python(spark, data_dir):
    plan = _plan(jobs.fact(spark, f"{data_dir}/sf0.001"))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_prunes_and_pushes_filters(spark, data_dir):
    plan = _plan(jobs.monthly_sales(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(line_no), GreaterThan(line_no,1)]" in plan


def test_results_do_not_depend_on_partitions(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    a = jobs.sales_vs_target(spark, folder).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        b = jobs.sales_vs_target(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    # Exact sums make the totals identical to the last bit, whatever the partitioning.
    assert diff(a, b, digits=17) == ([], [])


def test_distinct_customers_keep_no_sketch_for_each_order(spark, data_dir):
    plan = _plan(jobs.approx_distinct_customers_by_month(spark, f"{data_dir}/sf0.001"))
    sketches = [line for line in plan.splitlines() if "approx_count_distinct" in line]
    assert sketches and not any("order_id" in line.split("functions=")[0] for line in sketches)


def test_header_join_sorts_no_lines(spark, data_dir):
    plan = _plan(jobs.fact(spark, f"{data_dir}/sf0.001"))
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
