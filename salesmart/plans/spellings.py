"""Ids and names that differ only in letter case, outer white space or Unicode form."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from salesmart.operators.validate import VALID_ROWS_SQL


@F.pandas_udf(StringType())
def _composed(values: pd.Series) -> pd.Series:
    return values.map(lambda v: unicodedata.normalize("NFC", v))


def spelling_variants(valid_orders: DataFrame, valid_details: DataFrame, valid_targets: DataFrame) -> DataFrame:
    """Each raw value whose conformed form other raw values of its field share, with its number of lines.

    Conformed: composed (NFC), in lower case, without white space at either end. Values are
    counted before anything else, so each distinct value is conformed once, and only those
    outside ASCII go through Python.
    """
    fields = [
        (valid_orders, ("order_id", "customer_name", "state", "city")),
        (valid_details, ("order_id", "category", "sub_category")),
        (valid_targets, ("category",)),
    ]
    values = None
    for rows, names in fields:
        named = F.explode(F.array(*[F.struct(F.lit(n).alias("field"), F.col(n).alias("value")) for n in names])).alias("v")
        part = rows.select(named).groupBy("v.field", "v.value").agg(F.count(F.lit(1)).alias("lines"))
        values = part if values is None else values.unionByName(part)
    distinct = values.groupBy("field", "value").agg(F.sum("lines").alias("lines"))
    plain = F.col("value").rlike(r"^\p{ASCII}*\z")
    composed = distinct.where(plain).withColumn("composed", F.col("value")).unionByName(
        distinct.where(~plain).withColumn("composed", _composed("value"))
    )
    conformed = composed.withColumn("conformed", F.regexp_replace(F.lower("composed"), r"(?U)^\s+|\s+\z", ""))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("field", "conformed"))
    return conformed.withColumn("spellings", spellings).where("spellings > 1").select("field", "value", "conformed", "lines")


_WS = r"[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"

SPELLING_VARIANTS_SQL = f"""WITH {VALID_ROWS_SQL},
v AS (
  SELECT unnest([('order_id', order_id), ('customer_name', customer_name), ('state', state), ('city', city)]) AS x FROM hdr_v
  UNION ALL SELECT unnest([('order_id', order_id), ('category', category), ('sub_category', sub_category)]) FROM det_v
  UNION ALL SELECT ('category', category) FROM tgt_v
),
c AS (
  SELECT x[1] AS field, x[2] AS value, count(*) AS lines,
         regexp_replace(lower(nfc_normalize(x[2])), '^{_WS}|{_WS}$', '', 'g') AS conformed
  FROM v GROUP BY ALL
)
SELECT field, value, conformed, lines FROM c QUALIFY count(*) OVER (PARTITION BY field, conformed) > 1"""
