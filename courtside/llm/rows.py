"""Row functions over Arrow batches, shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Rows of one output batch.
BATCH_ROWS = 2000

#: Rows of one input batch, at most.  Texts are long, and a batch is held by the JVM and by Python.
INPUT_ROWS = 500
ARROW_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def map_rows(
    df: DataFrame,
    rows: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
    batch_rows: int = BATCH_ROWS,
) -> DataFrame:
    """Run ``rows`` over each partition: it turns an iterator of row tuples into another one.

    Rows stream through Arrow batches in the partition's order, so a task holds one batch of
    input and one of output.  Binary columns arrive as ``bytes``, nulls as ``None``.  Spark takes
    the size of input batches from the session, so a larger setting there is lowered.
    """
    conf = df.sparkSession.conf
    if not 0 < int(conf.get(ARROW_ROWS)) <= INPUT_ROWS:
        conf.set(ARROW_ROWS, INPUT_ROWS)
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch(held: list[tuple]) -> pa.RecordBatch:
            columns = zip(*held, strict=True)
            return pa.RecordBatch.from_arrays(
                [pa.array(c, field.type) for c, field in zip(columns, arrow, strict=True)],
                schema=arrow,
            )

        given = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
        held: list[tuple] = []
        for row in rows(given):
            held.append(row)
            if len(held) >= batch_rows:
                yield batch(held)
                held = []
        if held:
            yield batch(held)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, schema)


def utf8(column: str) -> Column:
    """A string column as its UTF-8 bytes, a null as no bytes.

    ``bytes.split()`` without arguments splits at exactly the ASCII white space 0x20 and
    0x09-0x0D, which is the word rule of most operators here.
    """
    return F.coalesce(F.col(column).cast("binary"), F.lit(b"")).alias(column)
