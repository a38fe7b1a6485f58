"""Ready-to-run jobs: each takes a SparkSession and a landing folder and returns a DataFrame.

A landing folder holds the three inputs, either as line tables (`header_lines`,
`detail_lines`, `target_lines` Parquet, plus `landing_files`) or as folders of
delivered text files (`list_of_orders/`, `order_details/`, `sales_target/`).

Reports are computed from the inputs through the same lazy plan as the load, so
Catalyst prunes each one to the columns and joins it needs. Jobs that write (the
batch load) place their tables under the session's work folder: the shared folder
named by `spark.checkpoint.dir`.
"""

from __future__ import annotations

import uuid
from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import groups, keys, targets
from salesmart.plans import baskets, cohorts, forecast, quality, redelivery, report, sales, spellings
from salesmart.plans.incremental import IncrementalTarget, load_new_files
from salesmart.plans.inputs import SalesInputs
from salesmart.plans.load import LoadTarget, load_sales_fact
from salesmart.schemas import DATASETS, DETAILS
from salesmart.sources import lines as line_sources
from salesmart.sources.tables import read_table
from salesmart.workspace import checkpointed, new_folder, work_dir

FACT_TABLE = "salesmart_sales_fact"
FACT_BY_PERIOD_TABLE = "salesmart_sales_fact_by_period"
REJECT_TABLE = "salesmart_rejected_rows"


def default_load_target(spark: SparkSession) -> LoadTarget:
    root = work_dir(spark) + "/salesmart"
    return LoadTarget(
        fact_table=FACT_TABLE,
        fact_location=f"{root}/tables/sales_fact",
        reject_table=REJECT_TABLE,
        reject_location=f"{root}/tables/rejected_rows",
    )


def by_period_load_target(spark: SparkSession) -> LoadTarget:
    """The default target with the fact table partitioned by order month."""
    root = work_dir(spark) + "/salesmart"
    return replace(
        default_load_target(spark),
        fact_table=FACT_BY_PERIOD_TABLE,
        fact_location=f"{root}/tables/sales_fact_by_period",
        fact_partition_by=("order_period",),
    )


def _inputs(spark: SparkSession, input_dir: str) -> SalesInputs:
    return SalesInputs.from_folder(spark, input_dir)


# ---- inputs and validation -------------------------------------------------


def input_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    return line_sources.input_lines(spark, input_dir)


def split_input_fields(spark: SparkSession, input_dir: str) -> DataFrame:
    return quality.split_input_fields(line_sources.input_lines(spark, input_dir))


def valid_order_headers(spark: SparkSession, input_dir: str) -> DataFrame:
    return _inputs(spark, input_dir).valid_orders.drop("order_date_text")


def valid_order_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    return _inputs(spark, input_dir).valid_details


def valid_sales_targets(spark: SparkSession, input_dir: str) -> DataFrame:
    return _inputs(spark, input_dir).valid_targets


def rejected_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    return _inputs(spark, input_dir).rejected


def _all_classified(inputs: SalesInputs) -> DataFrame:
    """(dataset, file_name, reason) for every input line of every dataset."""
    out = None
    for d in DATASETS:
        part = inputs.classified(d).select(F.lit(d).alias("dataset"), "file_name", "reason")
        out = part if out is None else out.unionByName(part)
    return out


def reject_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    return quality.reject_summary(_all_classified(_inputs(spark, input_dir)))


def file_quality_report(spark: SparkSession, input_dir: str) -> DataFrame:
    classified = _all_classified(_inputs(spark, input_dir)).select("file_name", "reason")
    return quality.file_quality_report(classified, line_sources.landing_files(spark, input_dir))


def month_label_periods(spark: SparkSession, input_dir: str) -> DataFrame:
    return targets.month_label_periods(_inputs(spark, input_dir).targets_lines)


def dedupe_sales_targets(spark: SparkSession, input_dir: str) -> DataFrame:
    return _inputs(spark, input_dir).targets


def target_key_collisions(spark: SparkSession, input_dir: str) -> DataFrame:
    return targets.target_key_collisions(_inputs(spark, input_dir).valid_targets)


def target_revisions(spark: SparkSession, input_dir: str) -> DataFrame:
    return targets.target_revisions(_inputs(spark, input_dir).valid_targets)


def repeated_detail_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    return quality.repeated_detail_lines(_inputs(spark, input_dir).details_lines)


def redelivered_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Files delivered again under another name, and the sales that they count twice."""
    inputs, lines = _inputs(spark, input_dir), None
    for d in DATASETS:
        valid = F.col("reason").isNull()
        amount = F.when(valid, F.col("amount")) if d == DETAILS else F.lit(None).cast("double")
        part = inputs.classified(d).select("file_name", "line_no", "line", valid.alias("valid"), amount.alias("amount"))
        lines = part if lines is None else lines.unionByName(part)
    return redelivery.redelivered_files(lines, line_sources.listed_files(spark, input_dir))


def city_in_several_states(spark: SparkSession, input_dir: str) -> DataFrame:
    return quality.city_in_several_states(_inputs(spark, input_dir).valid_orders)


# ---- order keys and groups ---------------------------------------------------


def unmatched_order_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    inputs = _inputs(spark, input_dir)
    return keys.unmatched_order_keys(inputs.valid_orders, inputs.valid_details)


def duplicate_order_headers(spark: SparkSession, input_dir: str) -> DataFrame:
    inputs = _inputs(spark, input_dir)
    return keys.duplicate_order_headers(inputs.valid_orders, inputs.valid_details)


def rejected_order_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    inputs = _inputs(spark, input_dir)
    return keys.rejected_order_ids(inputs.classified_details, inputs.valid_orders)


def cogroup_orders_details(spark: SparkSession, input_dir: str) -> DataFrame:
    inputs = _inputs(spark, input_dir)
    return groups.cogroup_orders_details(inputs.valid_orders, inputs.valid_details)


def expand_order_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    inputs = _inputs(spark, input_dir)
    grouped = groups.cogroup_orders_details(inputs.valid_orders, inputs.valid_details)
    return groups.expand_order_groups(grouped, inputs.targets)


def lines_before_header(spark: SparkSession, input_dir: str) -> DataFrame:
    inputs = _inputs(spark, input_dir)
    return quality.lines_before_header(
        inputs.valid_orders, inputs.valid_details, line_sources.landing_files(spark, input_dir)
    )


def arrival_lag_by_month(spark: SparkSession, input_dir: str) -> DataFrame:
    inputs = _inputs(spark, input_dir)
    return quality.arrival_lag_by_month(inputs.fact(keep=("file_name",)), line_sources.landing_files(spark, input_dir))


# ---- the load ----------------------------------------------------------------


def batch_sales_fact(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load `input_dir` into the fact table under the work folder; rows written."""
    return load_sales_fact(spark, input_dir, default_load_target(spark))


def batch_sales_fact_strict(spark: SparkSession, input_dir: str) -> DataFrame:
    """The load in strict mode: raises StrictLoadError, writing nothing, on unprocessable input."""
    return load_sales_fact(spark, input_dir, default_load_target(spark), strict=True)


def sales_fact_readback(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load `input_dir`, then read the fact table back in full."""
    load_sales_fact(spark, input_dir, default_load_target(spark))
    return read_table(spark, FACT_TABLE)


def sales_fact_by_period_partition(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load `input_dir` into a fact table partitioned by order month; its rows.

    A filter on `order_period` over this table reads only the matching month folders
    (partition pruning), so a monthly report at scale scans one month, not the history.
    Lines without a header land in the NULL-month partition.
    """
    return load_sales_fact(spark, input_dir, by_period_load_target(spark))


def sales_fact_in_two_loads(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load the files landed before 2022, then all later ones into the months that they change; the table's rows.

    Each run starts a new fact table. A regular load calls `load_new_files` with one target every time.
    """
    name = f"{FACT_TABLE}_{uuid.uuid4().hex}"
    target = IncrementalTarget(name, f"{name}_rejects", new_folder(spark, "salesmart/tables/sales_fact_by_file"))
    load_new_files(spark, input_dir, target, landed_before=datetime(2022, 1, 1, tzinfo=timezone.utc))
    return load_new_files(spark, input_dir, target)


def fact(spark: SparkSession, input_dir: str) -> DataFrame:
    """The fact rows of `input_dir`, computed and not written."""
    return _inputs(spark, input_dir).fact()


def summed_fact(spark: SparkSession, input_dir: str) -> DataFrame:
    """The fact rows of `input_dir` summed up per order, category and sub-category."""
    return _inputs(spark, input_dir).summed_fact()


# ---- reports over the fact rows ----------------------------------------------


def sales_vs_target(spark: SparkSession, input_dir: str) -> DataFrame:
    return sales.sales_vs_target(summed_fact(spark, input_dir))


def yearly_sales_vs_target(spark: SparkSession, input_dir: str) -> DataFrame:
    return sales.yearly_sales_vs_target(sales_vs_target(spark, input_dir))


def category_sales_vs_target_ytd(spark: SparkSession, input_dir: str) -> DataFrame:
    return sales.category_sales_vs_target_ytd(sales_vs_target(spark, input_dir))


def fanout_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    inputs = _inputs(spark, input_dir)
    return quality.fanout_reconciliation(inputs.valid_details, inputs.fact())


def lines_without_target(spark: SparkSession, input_dir: str) -> DataFrame:
    return quality.lines_without_target(fact(spark, input_dir))


def targets_without_sales(spark: SparkSession, input_dir: str) -> DataFrame:
    inputs = _inputs(spark, input_dir)
    return quality.targets_without_sales(inputs.targets, inputs.fact())


def monthly_sales(spark: SparkSession, input_dir: str) -> DataFrame:
    return sales.monthly_sales(summed_fact(spark, input_dir))


def daily_sales(spark: SparkSession, input_dir: str) -> DataFrame:
    return sales.daily_sales(summed_fact(spark, input_dir))


def sales_by_state(spark: SparkSession, input_dir: str) -> DataFrame:
    return sales.sales_by_state(summed_fact(spark, input_dir))


def sales_by_city(spark: SparkSession, input_dir: str) -> DataFrame:
    return sales.sales_by_city(summed_fact(spark, input_dir))


def sales_by_category(spark: SparkSession, input_dir: str) -> DataFrame:
    return sales.sales_by_category(summed_fact(spark, input_dir))


def sub_category_rank(spark: SparkSession, input_dir: str) -> DataFrame:
    return sales.sub_category_rank(sales_by_category(spark, input_dir))


def state_monthly_sales(spark: SparkSession, input_dir: str) -> DataFrame:
    return sales.state_monthly_sales(summed_fact(spark, input_dir))


def category_share_by_state(spark: SparkSession, input_dir: str) -> DataFrame:
    return sales.category_share_by_state(summed_fact(spark, input_dir))


def month_over_month_growth(spark: SparkSession, input_dir: str) -> DataFrame:
    return sales.month_over_month_growth(sales_vs_target(spark, input_dir))


def order_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    return sales.order_totals(summed_fact(spark, input_dir))


def top_orders_by_sales(spark: SparkSession, input_dir: str) -> DataFrame:
    return sales.top_orders_by_sales(order_totals(spark, input_dir))


def largest_orders_by_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    return sales.largest_orders_by_lines(order_totals(spark, input_dir))


def loss_making_orders(spark: SparkSession, input_dir: str) -> DataFrame:
    return sales.loss_making_orders(order_totals(spark, input_dir))


def customer_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    return sales.customer_summary(summed_fact(spark, input_dir))


def top_customers(spark: SparkSession, input_dir: str) -> DataFrame:
    return sales.top_customers(customer_summary(spark, input_dir))


def new_vs_returning_customers(spark: SparkSession, input_dir: str) -> DataFrame:
    return sales.new_vs_returning_customers(summed_fact(spark, input_dir))


def customer_cohort_retention(spark: SparkSession, input_dir: str) -> DataFrame:
    return cohorts.customer_cohort_retention(summed_fact(spark, input_dir))


def sub_categories_bought_together(spark: SparkSession, input_dir: str) -> DataFrame:
    return baskets.sub_categories_bought_together(_inputs(spark, input_dir).valid_details)


def spelling_variants(spark: SparkSession, input_dir: str) -> DataFrame:
    inputs = _inputs(spark, input_dir)
    return spellings.spelling_variants(inputs.valid_orders, inputs.valid_details, inputs.valid_targets)


def category_sales_forecast(spark: SparkSession, input_dir: str) -> DataFrame:
    """Each category's last twelve months as forecast from the months before, beside what was sold."""
    monthly = checkpointed(sales_vs_target(spark, input_dir))
    return forecast.category_sales_forecast(monthly, dedupe_sales_targets(spark, input_dir))


def average_order_value_by_month(spark: SparkSession, input_dir: str) -> DataFrame:
    return sales.average_order_value_by_month(summed_fact(spark, input_dir))


def approx_distinct_customers_by_month(spark: SparkSession, input_dir: str) -> DataFrame:
    return sales.approx_distinct_customers_by_month(summed_fact(spark, input_dir))


def approx_amount_quantiles_by_category(spark: SparkSession, input_dir: str) -> DataFrame:
    return sales.approx_amount_quantiles_by_category(fact(spark, input_dir))


def report_pages(spark: SparkSession, input_dir: str) -> DataFrame:
    return report.report_pages(checkpointed(summed_fact(spark, input_dir)))
