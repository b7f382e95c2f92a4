"""Final games whose box scores have still to be fetched."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators.current import current_games, final_games, line_records
from courtside.operators.records import valid_pages
from courtside.operators.selection import game_feed_pages
from courtside.sources.fetch import game_feed_query

_NEWEST = F.struct("fetched_at", "crawl_id", "feed", "page")


def box_score_backlog(game_pages: DataFrame, stat_pages: DataFrame) -> DataFrame:
    """Final games with no landed line, or fewer than their own feed announced, and the query
    string of the request that would fetch each."""
    games = final_games(current_games(game_pages, ["season", "status"])).select("game_id", "season")
    lines = line_records(stat_pages, ["game_id"], keep=()).select("stat_id", "game_id").distinct() \
        .groupBy("game_id").agg(F.count("stat_id").alias("lines"))
    announced = game_feed_pages(valid_pages(stat_pages)).select(
        F.regexp_extract("feed", r"game_ids\[\]=([0-9]+)", 1).try_cast("bigint").alias("game_id"),
        F.col("meta.total_count").alias("expected_lines"), _NEWEST.alias("newest")) \
        .groupBy("game_id").agg(F.max_by("expected_lines", "newest").alias("expected_lines"))
    count = F.coalesce("lines", F.lit(0))
    return games.join(lines, "game_id", "left").join(announced, "game_id", "left") \
        .where((count == 0) | (count < F.col("expected_lines"))) \
        .select("game_id", "season", count.alias("lines"), "expected_lines", game_feed_query().alias("feed"))
