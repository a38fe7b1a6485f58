"""A long-running fact stream in which headers and targets keep landing too.

Each order line is joined with the headers and targets whose files had arrived when its own
file did. So a written row never changes, and the result doesn't depend on which files
share a micro-batch, or on restarts.

Headers and targets are parsed once, by the first micro-batch after they land, and kept in a
store beside the output. Before a micro-batch joins its lines it adds all header and target
files that have landed by now, so those that arrived with its last file are never missed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesmart.operators import validate
from salesmart.operators.broadcast import broadcast_if_small
from salesmart.schemas import ORDERS, TARGETS
from salesmart.sources.lines import listed_text_files, read_files, skip_first_lines
from salesmart.streaming.load import StreamPaths, classified_detail_stream, facts_and_rejects, write_batch

_STORED = {
    ORDERS: "file_name string, arrived_at timestamp, order_id string, order_date date, customer_name string, state string, city string, "
    "order_period string",
    TARGETS: "file_name string, arrived_at timestamp, line_no long, month_of_order_date string, category string, target double, "
    "sales_target_period string",
}
_VALID = {ORDERS: validate.valid_orders, TARGETS: validate.valid_targets}


def with_headers_as_of(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Each line with every header of its order that arrived no later than the line (left join)."""
    side = headers.select(
        F.col("order_id").alias("header_order"), F.col("arrived_at").alias("header_arrived"),
        "order_date", "customer_name", "state", "city", "order_period",
    ).hint("shuffle_hash")  # as in join_details_orders
    known = (F.col("order_id") == F.col("header_order")) & (F.col("header_arrived") <= F.col("arrived_at"))
    return lines.join(side, known, "left").drop("header_order", "header_arrived")


def target_periods_of_force(targets: DataFrame) -> DataFrame:
    """Valid target lines that were ever the last of their label and category, with the time that ended it (or null)."""
    later = Window.partitionBy("month_of_order_date", "category").orderBy("line_no", "file_name").rowsBetween(1, Window.unboundedFollowing)
    ended = targets.withColumn("replaced_at", F.min("arrived_at").over(later))
    return ended.where(F.col("replaced_at").isNull() | (F.col("replaced_at") > F.col("arrived_at")))


def with_targets_as_of(lines: DataFrame, targets: DataFrame) -> DataFrame:
    """Each line with the targets of its month and category that were in force when it arrived (left join)."""
    side = broadcast_if_small(target_periods_of_force(targets).select(
        F.col("category").alias("target_category"), F.col("arrived_at").alias("target_arrived"), "replaced_at",
        "month_of_order_date", "target", "sales_target_period",
    ))
    in_force = (F.col("target_arrived") <= F.col("arrived_at")) & (F.col("replaced_at").isNull() | (F.col("arrived_at") < F.col("replaced_at")))
    same = (F.col("order_period") == F.col("sales_target_period")) & (F.col("category") == F.col("target_category"))
    return lines.join(side, same & in_force, "left").drop("target_category", "target_arrived", "replaced_at")


class LandedStore:
    """The valid lines of all landed files of one dataset, each file parsed once.

    A micro-batch adds one folder of rows and one with the names of its files. A repeated
    micro-batch replaces both.
    """

    def __init__(self, spark: SparkSession, landing_dir: str, dataset: str, folder: str):
        self.spark, self.landing_dir, self.dataset = spark, landing_dir, dataset
        self.rows_folder, self.files_folder = f"{folder}/{dataset}/rows", f"{folder}/{dataset}/files"

    def _read(self, folder: str, schema: str) -> DataFrame:
        return self.spark.read.schema(f"{schema}, batch long").parquet(folder)

    def catch_up(self, batch_id: int) -> DataFrame:
        """Add the files landed since the last micro-batch; return all rows."""
        landed, write = listed_text_files(self.spark, self.landing_dir, self.dataset), lambda df: df.write.mode("overwrite")
        if batch_id:
            known = self._read(self.files_folder, "file_name string").where(F.col("batch") < batch_id)
            landed = landed.join(known, "file_name", "left_anti")
        write(landed).parquet(f"{self.files_folder}/batch={batch_id}")
        files = self.spark.read.parquet(f"{self.files_folder}/batch={batch_id}")
        lines = skip_first_lines(read_files(self.spark, self.landing_dir, self.dataset, files))
        valid = _VALID[self.dataset](validate.classify(lines, self.dataset))
        names = [part.split()[0] for part in _STORED[self.dataset].split(", ")]
        rows = valid.join(broadcast_if_small(files.select("file_name", "arrived_at")), "file_name").select(*names)
        write(rows).parquet(f"{self.rows_folder}/batch={batch_id}")
        return self._read(self.rows_folder, _STORED[self.dataset]).where(F.col("batch") <= batch_id).drop("batch")


def start_current_sales_fact_stream(
    spark: SparkSession, landing_dir: str, output: StreamPaths, available_now: bool = True, files_per_trigger: int | None = None
) -> StreamingQuery:
    """Start the stream. `read_stream_fact` and `read_stream_rejects` read what it has written.

    The checkpoint folder also holds the stored headers and targets, so both start and stop
    being valid together. The other options are those of `start_sales_fact_stream`.
    """
    stores = {d: LandedStore(spark, landing_dir, d, f"{output.checkpoint}/landed") for d in (ORDERS, TARGETS)}

    def write(batch: DataFrame, batch_id: int) -> None:
        headers, targets = (stores[d].catch_up(batch_id) for d in (ORDERS, TARGETS))
        enrich = lambda lines: with_targets_as_of(with_headers_as_of(lines, headers), targets)
        rows = facts_and_rejects(batch, enrich, keep=("arrived_at",))
        write_batch(rows, output, batch_id)

    writer = (
        classified_detail_stream(spark, landing_dir, files_per_trigger, keep=("arrived_at",))
        .writeStream.option("checkpointLocation", output.checkpoint)
        .queryName("current_sales_fact_stream")
        .foreachBatch(write)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# Reference SQL (DuckDB): continues the CTEs of VALID_ROWS_SQL. The targets in force are found anew for each arrival.
SALES_FACT_AS_OF_ARRIVAL_SQL = f"""WITH {validate.VALID_ROWS_SQL},
lines AS (SELECT d.*, l.arrived_at FROM det_v d JOIN landing_files l USING (file_name)),
headers AS (SELECT h.*, l.arrived_at FROM hdr_v h JOIN landing_files l USING (file_name)),
targets AS (SELECT t.*, l.arrived_at FROM tgt_v t JOIN landing_files l USING (file_name)),
arrivals AS (SELECT DISTINCT arrived_at FROM lines),
in_force AS (
  SELECT a.arrived_at, t.month_of_order_date, t.category, arg_max(t.target, t.line_no) AS target,
         any_value(t.sales_target_period) AS sales_target_period
  FROM arrivals a JOIN targets t ON t.arrived_at <= a.arrived_at GROUP BY ALL
)
SELECT d.order_id, d.amount, d.profit, d.quantity, d.category, d.sub_category,
       h.order_date, h.customer_name, h.state, h.city, strftime(h.order_date, '%Y-%m') AS order_period,
       t.month_of_order_date, t.target, t.sales_target_period
FROM lines d
LEFT JOIN headers h ON d.order_id = h.order_id AND h.arrived_at <= d.arrived_at
LEFT JOIN in_force t ON t.arrived_at = d.arrived_at AND t.category = d.category
     AND t.sales_target_period = strftime(h.order_date, '%Y-%m')"""
