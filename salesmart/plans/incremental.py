"""Loading only new files into a fact table stored by order month.

The result is always that of one full load over all files loaded so far, but a load reads
only its own files and writes only the months that they change:

* a new order line adds rows to the months of its order's headers;
* a new header adds rows for the order's earlier lines, which until then have the NULL month
  or, with a further copy of a header, lie in other headers' months;
* a new target line changes the target columns of its month.

Every table below is stored in parts, one for each load. The table `<fact table>_loads` lists
the finished loads and says which months are to be read from which of them. Replacing its few rows
is the last step of a load and its only visible one, so a load that fails changes
nothing and can be repeated. Parts of months that a later load wrote again stay until their
owner deletes them. Run one load at a time.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from salesmart.operators.enrich import join_sales_targets
from salesmart.operators.targets import dedupe_sales_targets
from salesmart.plans.inputs import SalesInputs
from salesmart.schemas import REJECT_COLUMNS, REJECT_SCHEMA, SALES_FACT_COLUMNS, SALES_FACT_SCHEMA
from salesmart.sources import tables
from salesmart.sources.lines import listed_files
from salesmart.workspace import checkpointed

_LINE = ("order_id", "amount", "profit", "quantity", "category", "sub_category")
_HEADER = ("order_date", "customer_name", "state", "city", "order_period", "header_id")


def _layout(start: StructType, *columns: tuple[str, str | DataType]) -> StructType:
    schema = StructType(list(start.fields))
    for name, kind in columns:
        schema = schema.add(name, kind)
    return schema


_NONE, _LOAD = StructType(), ("load", "string")
_TEXT = lambda *names: tuple((name, "string") for name in names)
_HEADERS = _layout(
    _NONE, *_TEXT("order_id"), ("order_date", "date"), *_TEXT("customer_name", "state", "city", "order_period", "header_id"), _LOAD
)
_TARGETS = _layout(
    _NONE, *_TEXT("file_name"), ("line_no", "long"), *_TEXT("month_of_order_date", "category"), ("target", "double"),
    *_TEXT("sales_target_period"), _LOAD,
)
_FILES = _layout(_NONE, *_TEXT("file_name"), _LOAD)
_LOADS = _layout(_NONE, _LOAD, ("periods", ArrayType(StringType())))
# A line with several targets has several rows; `first_target` is true for one of them.
_FACTS = _layout(SALES_FACT_SCHEMA, *_TEXT("header_id"), ("first_target", "boolean"), _LOAD)
_REJECTS = _layout(REJECT_SCHEMA, _LOAD)


@dataclass(frozen=True)
class IncrementalTarget:
    """The fact table and the reject table, which are views, and the folder for the rows behind them."""

    fact_table: str
    reject_table: str
    location: str


class _Store:
    """The stored parts behind a target, as seen by one load."""

    def __init__(self, spark: SparkSession, target: IncrementalTarget):
        self.spark, self.target, self.load = spark, target, f"load-{uuid.uuid4().hex}"
        self.loads_table = f"{target.fact_table}_loads"
        parts = {"facts": _FACTS, "rejects": _REJECTS, "headers": _HEADERS, "targets": _TARGETS, "files": _FILES}
        for name, schema in parts.items():
            by = ("load", "order_period") if name == "facts" else ("load",)
            tables.create_table_if_needed(spark, self.table(name), schema, f"{target.location}/{name}", by)
        tables.create_table_if_needed(spark, self.loads_table, _LOADS, f"{target.location}/loads")
        months = f"SELECT load, explode(periods) AS period FROM {self.loads_table}"
        spark.sql(
            f"CREATE VIEW IF NOT EXISTS {target.fact_table} AS SELECT {', '.join(f'f.{c}' for c in SALES_FACT_COLUMNS)} "
            f"FROM {self.table('facts')} f JOIN ({months}) m ON f.load = m.load AND f.order_period <=> m.period"
        )
        spark.sql(
            f"CREATE VIEW IF NOT EXISTS {target.reject_table} AS SELECT {', '.join(REJECT_COLUMNS)} "
            f"FROM {self.table('rejects')} WHERE load IN (SELECT load FROM {self.loads_table})"
        )
        # One row for each load.
        self.months = {r["load"]: set(r["periods"]) for r in spark.table(self.loads_table).collect()}

    def table(self, name: str) -> str:
        return f"{self.target.fact_table}_{name}_by_load"

    def add(self, name: str, rows: DataFrame) -> DataFrame:
        """Store rows as this load's part, and read them back."""
        stored = self.spark.table(self.table(name))
        rows.withColumn("load", F.lit(self.load)).select(*stored.columns).write.insertInto(self.table(name))
        return self.spark.table(self.table(name)).where(F.col("load") == self.load)

    def before(self, name: str) -> DataFrame:
        """The rows of all finished loads."""
        return self.spark.table(self.table(name)).where(F.col("load").isin(*self.months))

    def facts(self, periods: set[str | None]) -> DataFrame:
        """The current fact rows of some months, once for each line and header."""
        places = F.lit(False)
        for load, held in self.months.items():
            wanted = held & periods
            month = F.col("order_period").isin(*(p for p in wanted if p is not None))
            places = places | ((F.col("load") == load) & (month | F.col("order_period").isNull() if None in wanted else month)) if wanted else places
        return self.spark.table(self.table("facts")).where(places & F.col("first_target")).select(*_LINE, *_HEADER)

    def finish(self, periods: set[str | None]) -> None:
        """Make this load's parts visible, and its rows those of `periods`."""
        rows = [(load, sorted(held - periods, key=str)) for load, held in self.months.items()] + [(self.load, sorted(periods, key=str))]
        folder = tables.write_version(self.spark.createDataFrame(rows, _LOADS).coalesce(1), f"{self.target.location}/loads")
        tables.publish_version(self.spark, self.loads_table, folder)


def _months(rows: DataFrame) -> set[str | None]:
    return {r[0] for r in rows.distinct().collect()}  # one row for each month


def _new_pairs(store: _Store, lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Each pair of a line and a header (or none) of which at least one is new."""
    old_headers = store.before("headers").drop("load")
    # As in join_details_orders, headers are hashed, so lines needn't be sorted.
    every_header = old_headers.unionByName(headers).hint("shuffle_hash")
    added = lines.select(*_LINE).join(every_header, "order_id", "left").select(*_LINE, *_HEADER)
    # Lines that an earlier load brought lie in the months of all their headers; one of these is enough.
    orders = headers.select("order_id").distinct()
    one_header = old_headers.join(orders, "order_id", "left_semi").groupBy("order_id").agg(F.min_by("order_period", "header_id").alias("p"), F.min("header_id").alias("header_id"))
    one_header = checkpointed(one_header)
    with_header = store.facts(_months(one_header.select("p"))).join(one_header.drop("p"), ["order_id", "header_id"], "left_semi")
    without = store.facts({None}).join(orders, "order_id", "left_semi")
    earlier = with_header.select(*_LINE).unionByName(without.select(*_LINE))
    return added.unionByName(earlier.join(headers.hint("shuffle_hash"), "order_id").select(*_LINE, *_HEADER))


def _with_targets(pairs: DataFrame, valid_targets: DataFrame) -> DataFrame:
    by_label = Window.partitionBy("sales_target_period", "category").orderBy("month_of_order_date")
    targets = dedupe_sales_targets(valid_targets).withColumn("nth", F.row_number().over(by_label))
    joined = join_sales_targets(pairs, targets, keep=("nth",))
    return joined.withColumn("first_target", F.coalesce(F.col("nth"), F.lit(1)) == 1).drop("nth")


def load_new_files(
    spark: SparkSession, input_dir: str, target: IncrementalTarget, landed_before: datetime | None = None
) -> DataFrame:
    """Load the files in `input_dir` that no earlier load took; return all rows of the fact table.

    With `landed_before` (with its time zone), files that landed later wait for another load.
    """
    store = _Store(spark, target)
    files = listed_files(spark, input_dir)
    if landed_before is not None:
        files = files.where(F.col("arrived_at") < F.lit(landed_before))
    files = checkpointed(files.join(store.before("files"), "file_name", "left_anti"))
    if not files.isEmpty():
        inputs = SalesInputs.from_files(spark, input_dir, files)
        inputs.keep_parsed_details()
        inputs.keep_parsed_orders()
        store.add("files", files)
        store.add("rejects", inputs.rejected)
        targets = store.add("targets", inputs.valid_targets)
        header_id = F.concat_ws(":", F.lit(store.load), F.monotonically_increasing_id())
        headers = store.add("headers", inputs.valid_orders.withColumn("header_id", header_id)).drop("load")
        pairs = checkpointed(_new_pairs(store, inputs.valid_details, headers))
        stored = set().union(*store.months.values())
        touched = _months(pairs.select("order_period")) | _months(targets.select("sales_target_period")) & stored | {None}
        waiting = store.facts({None}).join(headers, "order_id", "left_anti")
        rows = store.facts(touched - {None}).unionByName(waiting).unionByName(pairs)
        every_target = store.before("targets").unionByName(targets)
        store.add("facts", _with_targets(rows, every_target).hint("rebalance", "order_period"))
        store.finish(touched)
    return spark.table(target.fact_table)
