"""Loading new files only: any split of the files gives the rows of one full load."""

import os
import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from salesmart import jobs
from salesmart.plans import incremental
from salesmart.plans.incremental import IncrementalTarget, load_new_files
from salesmart.plans.inputs import SalesInputs
from salesmart.testing import diff
from tests.helpers import write_file

# Made up for the test: files in the order in which they land.
FILES = [
    ("order_details/1.csv", ["B-1,10,1,1,Toys,Cars", "B-2,5,1,2,Books,Maps", "B-2,5,1,2,Books,Maps", "B-1,x,1,1,Toys,Cars"]),
    ("list_of_orders/1.csv", ["B-1,01-04-2018,Ann,Goa,Panaji", "B-9,01-04-2019,Eve,Goa,Panaji"]),
    ("sales_target/1.csv", ["Apr-18,Toys,100", "APR-18,Toys,90", "May-18,Books,7", "Apr-19,Toys,5", ""]),
    ("list_of_orders/2.csv", ["B-2,02-05-2018,Bo,Goa,Panaji", "B-1,01-04-2018,Ann,Goa,Panaji", "B-1,03-05-2018,Ann,Goa,Panaji"]),
    ("order_details/2.csv", ["B-1,3,1,1,Toys,Dolls", "B-3,4,1,1,Toys,Cars"]),
    ("sales_target/2.csv", ["Apr-18,Toys,100", "Apr-18,Toys,120", "May-18,Toys,8", "MAY-18,Toys,9"]),
    ("order_details/3.csv", ["B-9,1,1,1,Toys,Cars"]),
]
START = datetime(2024, 1, 1, tzinfo=timezone.utc)


def _land(folder, files=FILES):
    for i, (name, lines) in enumerate(files):
        path = write_file(folder, name, ["title", *lines])
        stamp = (START + timedelta(days=i)).timestamp()
        os.utime(path, (stamp, stamp))


def _target(scratch, name):
    return IncrementalTarget(f"{name}_fact", f"{name}_rejects", f"{scratch}/{name}")


def _rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("cuts", [(1, 2, 3, 5), (4,)])
def test_any_split_gives_the_full_load(spark, scratch, cuts):
    folder = f"{scratch}/landing"
    _land(folder)
    target = _target(scratch, f"split_{len(cuts)}_{sum(cuts)}")
    for cut in cuts:
        load_new_files(spark, folder, target, START + timedelta(days=cut))
    rows = _rows(load_new_files(spark, folder, target))
    assert diff(rows, _rows(jobs.fact(spark, folder))) == ([], [])
    assert diff(_rows(spark.table(target.reject_table)), _rows(jobs.rejected_rows(spark, folder))) == ([], [])


def test_untouched_months_stay_and_known_files_are_skipped(spark, scratch):
    folder, target = f"{scratch}/landing", _target(scratch, "untouched")
    _land(folder)
    load_new_files(spark, folder, target)
    places = lambda: {p: r["load"] for r in spark.table(f"{target.fact_table}_loads").collect() for p in r["periods"]}
    before = places()
    load_new_files(spark, folder, target)
    assert places() == before and set(before) >= {"2018-04", "2018-05", "2019-04", None}
    _land(folder, [*FILES, ("order_details/4.csv", ["B-9,2,1,1,Toys,Cars"])])
    assert load_new_files(spark, folder, target).where("order_period = '2019-04'").count() == 2
    assert {p for p in before if places()[p] != before[p]} == {"2019-04", None}


@pytest.mark.parametrize("step", ["add", "finish"])
def test_failed_load_changes_nothing_and_can_be_repeated(spark, scratch, monkeypatch, step):
    folder, target = f"{scratch}/landing", _target(scratch, f"fails_{step}")
    _land(folder)
    before = _rows(load_new_files(spark, folder, target, START + timedelta(days=3)))
    works = getattr(incremental._Store, step)

    def broken(self, *args):
        if step == "finish" or args[0] == "facts":
            raise RuntimeError("made-up failure")
        return works(self, *args)

    with monkeypatch.context() as patch:
        patch.setattr(incremental._Store, step, broken)
        with pytest.raises(RuntimeError):
            load_new_files(spark, folder, target)
    assert diff(_rows(spark.table(target.fact_table)), before) == ([], [])
    assert diff(_rows(load_new_files(spark, folder, target)), _rows(jobs.fact(spark, folder))) == ([], [])


@pytest.mark.parametrize("tables", ["odd"])
def test_line_tables_in_random_loads(spark, scratch, data_dir, tables):
    folder, target = f"{data_dir}/{tables}", _target(scratch, f"random_{tables.replace('.', '_')}")
    low, high = spark.read.parquet(f"{folder}/landing_files.parquet").agg(F.min("arrived_at"), F.max("arrived_at")).first()
    rng = random.Random(1)
    for share in sorted(rng.random() for _ in range(2)):
        load_new_files(spark, folder, target, (low + (high - low) * share).astimezone(timezone.utc))
    assert diff(_rows(load_new_files(spark, folder, target)), _rows(jobs.fact(spark, folder))) == ([], [])


def test_kept_headers_are_not_parsed_again(spark, scratch):
    _land(scratch)
    inputs = SalesInputs.from_folder(spark, scratch)
    inputs.keep_parsed_orders()
    assert "split(" not in inputs.valid_orders._jdf.queryExecution().optimizedPlan().toString()
    assert inputs.valid_orders.count() == 5
