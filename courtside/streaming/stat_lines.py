"""Keep the current stat-lines table up to date from a stream of landed box-score pages.

Page files may arrive in any order, and an old landing may arrive after a newer one.  Every
micro-batch adds its own latest version of each line to the table (see ``deltas``), and the
version with the greatest (fetched_at, crawl_id, feed, page) is the current one.  So an older
landing that arrives late never replaces a newer line, and error rows change nothing.  Progress
is checkpointed: a restarted query resumes where it stopped.  The stream keeps no state of its
own; the table is the state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from courtside import schemas
from courtside.operators.current import current_lines
from courtside.operators.records import LANDING_ORDER
from courtside.streaming import deltas

STREAMED_LINE_COLUMNS = ("stat_id", "game_id", "team_id", "player_id", "pts", "stl", "fetched_at")
KEY = ("stat_id",)


def batch_latest_lines(pages: DataFrame) -> DataFrame:
    """The latest version of every line within one batch of landed pages, with the ordering
    columns a later merge needs."""
    return current_lines(pages, ["game_id", "team_id", "player_id", "pts", "stl"],
                         landing=LANDING_ORDER)


def start_stat_line_upsert(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    file_glob: str | None = None,
    compact_every: int = 20,
) -> StreamingQuery:
    """Start the stream from the page files at ``source`` into the table at ``table_path``."""
    reader = spark.readStream.schema(schemas.STAT_PAGES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    pages = reader.parquet(source)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        deltas.add_batch(batch_latest_lines(batch), table_path, KEY, LANDING_ORDER, batch_id, compact_every)

    writer = pages.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def compact(spark: SparkSession, table_path: str, upto: int) -> None:
    """Merge all batches up to ``upto`` into a new base."""
    deltas.compact(spark, table_path, KEY, LANDING_ORDER, upto)


def current_streamed_lines(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The current stat lines as the stream has built them so far."""
    table = deltas.current_rows(spark, table_path, KEY, LANDING_ORDER)
    return None if table is None else table.select(*STREAMED_LINE_COLUMNS)


def table_versions(spark: SparkSession, table_path: str) -> list[int]:
    """The last batch held by each base version, oldest first."""
    return [b for b, _ in deltas.bases(spark, table_path)]
