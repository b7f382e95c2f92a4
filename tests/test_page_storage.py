"""Whole pages are neither shuffled nor sorted to be stored, and their JSON text is compressed."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql.readwriter import DataFrameWriter

from courtside import jobs, schemas
from courtside.session import small_batches
from courtside.sources import files

T0 = dt.datetime(2024, 1, 1)
META = {"total_pages": 1, "current_page": 1}


def _pages(spark):
    rows = [(1, "", 1, T0, [{"id": 1}], META), (1, "", 1, T0, [{"id": 1}], META),
            (1, "", 1, T0 + dt.timedelta(1), [{"id": 2}], META), (2, "", 1, T0, None, None)]
    return spark.createDataFrame(rows, schemas.GAME_PAGES_SCHEMA)


def _shuffles(df):
    return "hashpartitioning" in df._jdf.queryExecution().toString()


def test_page_files_are_compressed_and_read_back(spark, scratch):
    path = os.path.join(scratch, "pages")
    files.raw_page_sink(_pages(spark).where("data is not null"), path)
    written = glob.glob(f"{path}/part-*")
    assert written and all(name.endswith(".json.gz") for name in written)
    assert files.json_page_scan(spark, path, schemas.GAME_PAGES_SCHEMA).count() == 3


def test_validation_writes_without_sorting_pages(spark, odd, monkeypatch):
    def refuse(*_):
        raise AssertionError("partitioned writes sort whole pages")
    monkeypatch.setattr(DataFrameWriter, "partitionBy", refuse)
    checked = jobs.page_validation(spark, odd)
    assert checked.where("reason = 'ok'").count() and checked.where("reason <> 'ok'").count()


def test_small_batches_hold_only_within(spark):
    name = "spark.sql.parquet.columnarReaderBatchSize"
    before = spark.conf.get(name)
    with pytest.raises(ValueError), small_batches(spark, 7):
        assert spark.conf.get(name) == "7"
        raise ValueError
    assert spark.conf.get(name) == before
