"""Rows are picked by number, whatever the partitions and however many ranges it takes."""

import pytest
from pyspark.sql import functions as F

from courtside.operators.picking import pick_rows
from courtside.session import cut_lineage


@pytest.mark.parametrize("most", [1, 3, 16_384])
@pytest.mark.parametrize("keep", [True, False])
def test_picked_rows(spark, most, keep):
    numbered = spark.range(90_000, numPartitions=2).withColumn("row", F.monotonically_increasing_id())
    table = cut_lineage(spark, numbered.union(numbered.limit(0)).withColumn("block", F.lit("clash")), "numbered")
    rows = table.filter("id % 7 = 3 and id > 40000").select("row")
    got = pick_rows(table, rows.union(rows).union(spark.sql("select cast(null as bigint)")), keep, most=most)
    assert got.columns == table.columns
    want = {i for i in range(90_000) if (i % 7 == 3 and i > 40_000) == keep}
    found = [r.id for r in got.filter("block = 'clash'").collect()]
    assert len(found) == len(want) and set(found) == want


def test_no_rows_are_picked(spark):
    table = spark.range(10).withColumn("row", F.monotonically_increasing_id())
    none = table.filter("false").select("row")
    assert pick_rows(table, none, keep=True).count() == 0
    assert pick_rows(table, none, keep=False).count() == 10
