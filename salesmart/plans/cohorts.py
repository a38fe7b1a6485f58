"""How many customers of each first month order again in later months."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.money import exact_sum, sql_exact_sum
from salesmart.operators.enrich import SALES_FACT_SQL


def customer_cohort_retention(fact: DataFrame) -> DataFrame:
    """Per cohort (month of a customer's first order) and months since: customers, their share and sales.

    Fact rows are summed up per customer and month first, the last point at which the number of
    lines matters. Sales stay exact, as each customer's months hold sums of cents.
    """
    monthly = (
        fact.where(F.col("order_period").isNotNull()).groupBy("customer_name", "order_period")
        .agg(exact_sum(F.col("amount")).alias("sales"))
    )
    cohorts = monthly.groupBy("customer_name").agg(F.min("order_period").alias("cohort"))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_customers"))
    number = lambda period: F.substring(period, 1, 4).cast("int") * 12 + F.substring(period, 6, 2).cast("int")
    active = (
        monthly.join(cohorts, "customer_name")
        .groupBy("cohort", (number(F.col("order_period")) - number(F.col("cohort"))).alias("months_since"))
        .agg(F.count(F.lit(1)).alias("customers"), exact_sum(F.col("sales")).alias("sales"))
    )
    return active.join(sizes, "cohort").select(
        "cohort", "months_since", "customers", "cohort_customers", (F.col("customers") / F.col("cohort_customers")).alias("retention"), "sales"
    )


CUSTOMER_COHORT_RETENTION_SQL = f"""WITH {SALES_FACT_SQL},
c AS (SELECT customer_name, min(order_date) AS first_date FROM fact WHERE order_period IS NOT NULL GROUP BY ALL),
n AS (SELECT strftime(first_date, '%Y-%m') AS cohort, count(*) AS cohort_customers FROM c GROUP BY ALL)
SELECT cohort, datediff('month', first_date, order_date)::INT AS months_since, count(DISTINCT customer_name) AS customers,
       any_value(cohort_customers) AS cohort_customers, count(DISTINCT customer_name) / any_value(cohort_customers) AS retention,
       {sql_exact_sum('amount')} AS sales
FROM fact JOIN c USING (customer_name) JOIN n ON cohort = strftime(first_date, '%Y-%m') GROUP BY ALL"""
