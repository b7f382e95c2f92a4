"""Streams resumed from a checkpoint give the same result as one batch run."""

import os
import random

import pyarrow.parquet as pq

from courtside.streaming import deltas, fetch_monitor
from courtside.plans import statements
from tests.oracle import assert_same, duck


def _split(src, out_dir, parts, seed):
    """Write the rows of ``src`` as ``parts`` files in shuffled order; return their paths."""
    table = pq.read_table(src)
    idx = list(range(table.num_rows))
    random.Random(seed).shuffle(idx)
    os.makedirs(out_dir)
    paths = []
    for i in range(parts):
        chunk = table.take(idx[i::parts])
        path = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(chunk, path)
        paths.append(path)
    return paths


def test_fetch_monitor_counts_late_rows(spark, odd, scratch):
    staged = os.path.join(scratch, "staged")
    _split(os.path.join(odd, "fetch_log.parquet"), staged, 5, seed=3)
    table, checkpoint = os.path.join(scratch, "table"), os.path.join(scratch, "checkpoint")
    fetch_monitor.start_fetch_monitor(spark, staged, table, checkpoint,
                                      max_files_per_trigger=1).awaitTermination()
    result = fetch_monitor.current_window_counts(spark, table)
    assert_same(result, duck(odd), statements()["streaming_fetch_monitor"])


def test_fetch_monitor_resumes_after_a_stop(spark, odd, scratch):
    staged, source = os.path.join(scratch, "staged"), os.path.join(scratch, "log")
    paths = _split(os.path.join(odd, "fetch_log.parquet"), staged, 5, seed=9)
    os.makedirs(source)
    table, checkpoint = os.path.join(scratch, "table"), os.path.join(scratch, "checkpoint")
    for landed in (paths[:3], paths[3:], []):
        for path in landed:
            os.link(path, os.path.join(source, os.path.basename(path)))
        fetch_monitor.start_fetch_monitor(spark, source, table, checkpoint, max_files_per_trigger=1,
                                          compact_every=2).awaitTermination()
    assert [batch for batch, _ in deltas.bases(spark, table)] == [1, 3]
    assert_same(fetch_monitor.current_window_counts(spark, table), duck(odd),
                statements()["streaming_fetch_monitor"])


def test_fetch_monitor_with_a_watermark(spark, odd, scratch):
    # One batch holds every row, so a watermark drops nothing and the counts stay exact.
    table, checkpoint = os.path.join(scratch, "table"), os.path.join(scratch, "checkpoint")
    staged = os.path.join(scratch, "staged")
    _split(os.path.join(odd, "fetch_log.parquet"), staged, 1, seed=5)
    fetch_monitor.start_fetch_monitor(spark, staged, table, checkpoint,
                                      late_rows_within="3650 days").awaitTermination()
    assert_same(fetch_monitor.current_window_counts(spark, table), duck(odd),
                statements()["streaming_fetch_monitor"])
