"""Monthly sales a year ahead, from each category's level, growth and seasons.

The model looks at up to six years before the forecast. A year's level is the median of its
months, so a single bulk order doesn't move it. A month's season is the median, over the
years, of its sales as a share of that level. The forecast is the latest level, grown by the
square root of the median yearly growth, times the season. Full growth overshoots: on held-out
years it did worse than none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

YEARS = 6
# Yearly growth is held within these bounds, which a category with few sales would leave by chance.
GROWTH = (0.8, 1.25)


def _number(period: Column) -> Column:
    """Months since year 0."""
    return F.substring(period, 1, 4).cast("int") * 12 + F.substring(period, 6, 2).cast("int") - 1


def _finite(value: Column) -> Column:
    return F.when(F.abs(value) < float("inf"), value)


def seasonal_forecast(history: DataFrame) -> DataFrame:
    """(category, ahead, forecast) for the twelve months after `history`, `ahead` from 0.

    `history` has (category, back, sales): `back` counts months from 0 for the last before the
    forecast. A month without a row had no sales, unless it lies before the category's first.
    Sales that are no finite number are left out.
    """
    every = history.groupBy("category").agg(F.sequence(F.lit(0), F.least(F.max("back"), F.lit(12 * YEARS - 1))).alias("backs"))
    filled = every.select("category", F.explode("backs").alias("back")).join(history.withColumn("known", F.lit(True)), ["category", "back"], "left")
    sales = F.when(F.col("known"), _finite(F.col("sales"))).otherwise(0.0)
    filled = filled.select("category", F.floor(F.col("back") / 12).alias("year"), (11 - F.col("back") % 12).alias("ahead"), sales.alias("sales"))
    levels = filled.groupBy("category", "year").agg(F.median("sales").alias("level"), F.avg("sales").alias("mean"), F.count("sales").alias("months"))
    earlier = levels.select("category", (F.col("year") - 1).alias("year"), F.col("level").alias("level_before"), F.col("months").alias("months_before"))
    grown = F.when((F.col("level_before") > 0) & (F.col("months_before") == 12), F.col("level") / F.col("level_before"))
    growth = levels.join(earlier, ["category", "year"]).groupBy("category").agg(F.median(grown).alias("growth"))
    seasons = (
        filled.join(levels, ["category", "year"]).groupBy("category", "ahead")
        .agg(F.median(F.when(F.col("level") > 0, F.col("sales") / F.col("level"))).alias("season"))
    )
    latest = levels.where("year = 0").select("category", "level", "mean")
    rate = F.least(F.greatest(F.coalesce("growth", F.lit(1.0)), F.lit(GROWTH[0])), F.lit(GROWTH[1]))
    ahead = latest.select("*", F.explode(F.sequence(F.lit(0), F.lit(11))).alias("ahead"))
    # A category that sells in less than half of the months has no level; its mean stands for every month.
    forecast = F.when(F.col("level") > 0, F.col("level") * F.sqrt(rate) * F.coalesce("season", F.lit(1.0))).otherwise(F.coalesce("mean", F.lit(0.0)))
    return ahead.join(growth, "category", "left").join(seasons, ["category", "ahead"], "left").select("category", "ahead", forecast.alias("forecast"))


def category_sales_forecast(monthly: DataFrame, targets: DataFrame) -> DataFrame:
    """The last twelve months' sales per category as forecast from earlier months, beside sales and targets.

    `monthly` has the rows of `sales_vs_target`, `targets` one row for each month label and category.
    """
    known = monthly.where(F.col("order_period").isNotNull()).select("order_period", _number(F.col("order_period")).alias("month"), "category", "sales")
    last = known.agg(F.max("month")).first()[0]
    first = (last or 0) - 11
    history = known.where(F.col("month") < first).select("category", (F.lit(first - 1) - F.col("month")).alias("back"), "sales")
    month = F.lit(first) + F.col("ahead")
    period = F.format_string("%04d-%02d", F.floor(month / 12), month % 12 + 1)
    largest = targets.groupBy(F.col("sales_target_period").alias("order_period"), "category").agg(F.max("target").alias("target"))
    return (
        seasonal_forecast(history).select(period.alias("order_period"), "category", "forecast")
        .join(known.select("order_period", "category", "sales"), ["order_period", "category"], "left")
        .join(largest, ["order_period", "category"], "left")
        .select("order_period", "category", "forecast", F.coalesce("sales", F.lit(0.0)).alias("sales"), "target")
    )
