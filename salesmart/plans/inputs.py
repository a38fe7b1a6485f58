"""The three landed inputs, classified once and shared by every job.

`SalesInputs` wraps the raw lines of one landing folder and derives from them the
classified, valid and rejected frames and the fact rows. Nothing is computed until
an action runs; each derived frame is a lazy plan over the scans.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import validate
from salesmart.operators.enrich import sales_fact, summed_lines
from salesmart.operators.targets import dedupe_sales_targets
from salesmart.schemas import DATASETS, DETAILS, ORDERS, TARGETS
from salesmart.sources import lines as line_sources
from salesmart.workspace import checkpointed


def spread(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Lines spread over at least as many tasks as the cluster has cores.

    Parsing and validation cost far more than reading, so a scan that yields fewer
    partitions than cores (a large file written as one row group, say) would leave
    cores idle. Such a scan is hash-partitioned on the line key, which keeps the
    split deterministic across task retries. A scan that is already wide enough is
    left alone, so at scale no extra shuffle is added.
    """
    cores = spark.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() >= cores:
        return lines
    return lines.repartition(cores, "file_name", "line_no")


@dataclass
class SalesInputs:
    orders_lines: DataFrame
    details_lines: DataFrame
    targets_lines: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, input_dir: str) -> "SalesInputs":
        """Input lines (titles removed) of the three datasets in a landing folder.

        Headers and order lines grow with the business and are spread over the
        cores; the monthly target file stays a few hundred lines and is not.
        """
        return cls._from_lines(spark, {d: line_sources.read_dataset_lines(spark, input_dir, d) for d in DATASETS})

    @classmethod
    def from_files(cls, spark: SparkSession, input_dir: str, files: DataFrame) -> "SalesInputs":
        """The same for the landed files named in `files` (file_name, dataset) alone."""
        return cls._from_lines(spark, {d: line_sources.read_files(spark, input_dir, d, files) for d in DATASETS})

    @classmethod
    def _from_lines(cls, spark: SparkSession, lines: dict[str, DataFrame]) -> "SalesInputs":
        parts = {d: line_sources.skip_first_lines(part) for d, part in lines.items()}
        return cls(spread(spark, parts[ORDERS]), spread(spark, parts[DETAILS]), parts[TARGETS])

    def keep_parsed_details(self) -> None:
        """Write the classified order lines to the shared work folder, so several outputs share one parse.

        Parsing dominates the cost of a load, and the load reads the classified lines
        for its strict checks, the fact rows and the rejects. The raw line text is kept
        only on rejected rows, so what is stored is little more than the parsed
        fields. Call before any other property is used.
        """
        self.__dict__["classified_details"] = self._kept(self.classified_details)

    def keep_parsed_orders(self) -> None:
        """The same for the order headers, for loads that store them beside the fact rows."""
        self.__dict__["classified_orders"] = self._kept(self.classified_orders)

    @staticmethod
    def _kept(classified: DataFrame) -> DataFrame:
        return checkpointed(classified.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line"))))

    def lines(self, dataset: str) -> DataFrame:
        return {ORDERS: self.orders_lines, DETAILS: self.details_lines, TARGETS: self.targets_lines}[dataset]

    @cached_property
    def classified_orders(self) -> DataFrame:
        return validate.classify_orders(self.orders_lines)

    @cached_property
    def classified_details(self) -> DataFrame:
        return validate.classify_details(self.details_lines)

    @cached_property
    def classified_targets(self) -> DataFrame:
        return validate.classify_targets(self.targets_lines)

    def classified(self, dataset: str) -> DataFrame:
        return {
            ORDERS: self.classified_orders,
            DETAILS: self.classified_details,
            TARGETS: self.classified_targets,
        }[dataset]

    @cached_property
    def valid_orders(self) -> DataFrame:
        return validate.valid_orders(self.classified_orders)

    @cached_property
    def valid_details(self) -> DataFrame:
        return validate.valid_details(self.classified_details)

    @cached_property
    def valid_targets(self) -> DataFrame:
        return validate.valid_targets(self.classified_targets)

    @cached_property
    def targets(self) -> DataFrame:
        """De-duplicated targets, one per raw (month label, category)."""
        return dedupe_sales_targets(self.valid_targets)

    @cached_property
    def rejected(self) -> DataFrame:
        """Every rejected line of the three datasets."""
        out = None
        for d in DATASETS:
            part = validate.rejects(self.classified(d), d)
            out = part if out is None else out.unionByName(part)
        return out

    def fact(self, keep: tuple[str, ...] = ()) -> DataFrame:
        """Fact rows (14 columns), computed from the inputs."""
        return sales_fact(self.valid_details, self.valid_orders, self.targets, keep)

    def summed_fact(self) -> DataFrame:
        """The fact rows summed up per order, category and sub-category, with `lines`; what most reports need."""
        return sales_fact(summed_lines(self.valid_details), self.valid_orders, self.targets, ("lines",))
