"""The batch load: tables created, replaced in full, untouched by a failed or refused run."""

import os
import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from salesmart.sources.tables import read_table

# Made up for the test: clean inputs a strict load accepts.
CLEAN_HEADERS = ["B-1,01-04-2018,Ann,Goa,Panaji", "B-2,02-05-2018,Bo,Goa,Panaji"]
CLEAN_DETAILS = ["B-1,10.50,1,1,Toys,Cars", "B-1,5,1,2,Toys,Dolls", "B-2,7,-1,1,Books,Maps"]
CLEAN_TARGETS = ["Apr-18,Toys,100", "May-18,Books,50", "", "Jun-18,Toys,"]


def test_failed_write_leaves_no_folder(spark, scratch):
    from salesmart.sources.tables import write_version

    broken = spark.range(3).select(F.raise_error(F.lit("made-up failure")).cast("string").alias("x"))
    with pytest.raises(Exception, match="made-up failure"):
        write_version(broken, f"{scratch}/table")
    assert not os.listdir(f"{scratch}/table")
