"""The command line runs the batch load and the streaming load."""

from salesmart.__main__ import main
from salesmart.sources.tables import read_table
from tests.helpers import write_file, write_landing

# Made up for the test.
HEADERS = ["B-1,01-04-2018,Ann,Goa,Panaji"]
DETAILS = ["B-1,10,1,1,Toys,Cars", "B-1,x,1,1,Toys,Cars"]
TARGETS = ["Apr-18,Toys,100"]


def test_load_command_partitions_by_month(spark, scratch):
    folder = write_landing(f"{scratch}/in", HEADERS, DETAILS, TARGETS)
    args = ["load", "--input-dir", folder, "--fact-table", "cli_month_fact", "--fact-location", f"{scratch}/month"]
    assert main([*args, "--partition-by-month"], spark) == 0
    assert [c.name for c in spark.catalog.listColumns("cli_month_fact") if c.isPartition] == ["order_period"]
    assert [r["order_period"] for r in read_table(spark, "cli_month_fact").collect()] == ["2018-04"]


def test_load_command_for_new_files(spark, scratch):
    folder = write_landing(f"{scratch}/in", HEADERS, DETAILS, TARGETS)
    args = ["load", "--input-dir", folder, "--fact-table", "cli_new_fact", "--fact-location", f"{scratch}/new", "--new-files-only"]
    assert main(args, spark) == 0
    write_file(folder, "order_details/2018/04/03/od-2.csv", ["title", "B-1,11,1,1,Toys,Cars"])
    assert main(args, spark) == 0
    assert [r["amount"] for r in read_table(spark, "cli_new_fact").orderBy("amount").collect()] == [10.0, 11.0]
