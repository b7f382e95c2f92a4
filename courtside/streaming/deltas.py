"""A table kept by a stream: a base plus a small delta for every micro-batch, all plain Parquet.

- A micro-batch writes only its own rows, to ``delta/batch=<id>/run=<uuid>``, so it costs in
  proportion to the batch and not to the table.
- Every so many batches the newest base and the deltas since are merged into a new base,
  ``base/upto=<id>_<uuid>``, named after the last batch that it holds.
- Readers take, for each key, the row with the greatest order over the newest base and the
  deltas of later batches.  Only those folders are opened.

A folder counts once Spark has marked it complete, so a job lost midway changes nothing, and a
batch that is replayed writes a second, equal delta.  Nothing is ever deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

from courtside.operators.merge import filesystem
from courtside.operators.records import latest


def _numbered(spark: SparkSession, folder: str, prefix: str) -> Iterator[tuple[int, str]]:
    """The folders ``<prefix><number>`` and ``<prefix><number>_...`` inside ``folder``."""
    fs, root, _ = filesystem(spark, folder)
    for status in fs.listStatus(root) if fs.exists(root) else ():
        name = status.getPath().getName()
        if name.startswith(prefix):
            yield int(name[len(prefix):].split("_")[0]), status.getPath().toString()


def _complete(spark: SparkSession, folder: str) -> bool:
    fs, marker, _ = filesystem(spark, f"{folder}/_SUCCESS")
    return fs.exists(marker)


def bases(spark: SparkSession, table: str) -> list[tuple[int, str]]:
    """Complete bases as (last batch held, path), oldest first."""
    return sorted(b for b in _numbered(spark, f"{table}/base", "upto=") if _complete(spark, b[1]))


def _deltas(spark: SparkSession, table: str, after: int, upto: int | None) -> list[str]:
    """Complete deltas of the batches after ``after``, up to and with ``upto``."""
    found = []
    for batch, folder in _numbered(spark, f"{table}/delta", "batch="):
        if batch > after and (upto is None or batch <= upto):
            fs, path, _ = filesystem(spark, folder)
            found += [run.getPath().toString() for run in fs.listStatus(path)]
    return [run for run in found if _complete(spark, run)]


def next_batch(spark: SparkSession, table: str) -> int:
    """A batch number that no delta has yet, for tables that are filled without a stream."""
    return max((batch for batch, _ in _numbered(spark, f"{table}/delta", "batch=")), default=-1) + 1


def current_rows(
    spark: SparkSession, table: str, key: Sequence[str], order: Sequence[str], upto: int | None = None
) -> DataFrame | None:
    """One row per key, that with the greatest order; None while the table has no batch."""
    held = bases(spark, table)[-1:]
    deltas = _deltas(spark, table, held[0][0] if held else -1, upto)
    parts = [spark.read.parquet(*paths) for paths in ([path for _, path in held], deltas) if paths]
    if not parts:
        return None
    return latest(parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1]), key, order)


def compact(spark: SparkSession, table: str, key: Sequence[str], order: Sequence[str], upto: int) -> None:
    """Write a new base that holds all batches up to ``upto``, unless there is one."""
    held = bases(spark, table)
    if held and held[-1][0] >= upto:
        return
    rows = current_rows(spark, table, key, order, upto)
    if rows is not None:
        rows.write.parquet(f"{table}/base/upto={upto:012d}_{uuid.uuid4().hex}")


def add_batch(
    rows: DataFrame, table: str, key: Sequence[str], order: Sequence[str], batch_id: int, compact_every: int
) -> None:
    """Write a micro-batch's rows, and a new base after every ``compact_every`` batches."""
    rows.write.parquet(f"{table}/delta/batch={batch_id}/run={uuid.uuid4().hex}")
    if compact_every and (batch_id + 1) % compact_every == 0:
        compact(rows.sparkSession, table, key, order, batch_id)
