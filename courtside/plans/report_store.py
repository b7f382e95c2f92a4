"""The player report of all seasons as a stored table, kept up to date from new landings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators import merge
from courtside.operators.current import current_games, current_lines
from courtside.operators.records import LANDING_ORDER

GAME_COLUMNS = ("season", "home_team_name", "home_team_score", "visitor_team_name", "visitor_team_score")
LINE_COLUMNS = ("game_id", "team_id", "player_name", "pts", "reb", "ast", "stl")


def refresh_report(
    spark: SparkSession, game_pages: DataFrame, stat_pages: DataFrame, store: str
) -> DataFrame:
    """Apply landed pages to the report stored under ``store`` and return the report.

    Only the given pages are read.  The store also holds the current games and lines, each with
    its place in the landing order, so pages may arrive in any order and a late old page changes
    nothing.  The report is joined from those two, since a new score of a game changes all of
    its rows and a line may move to another game.  Applying the same pages again writes nothing.
    """
    games = merge.merge_by_key(
        spark, current_games(game_pages, GAME_COLUMNS, landing=LANDING_ORDER),
        f"{store}/games", "game_id", order=LANDING_ORDER, unique=True)
    lines = merge.merge_by_key(
        spark, current_lines(stat_pages, LINE_COLUMNS, landing=LANDING_ORDER),
        f"{store}/lines", "stat_id", order=LANDING_ORDER, unique=True)
    report = lines.select("stat_id", *LINE_COLUMNS).join(games.select("game_id", *GAME_COLUMNS), "game_id").select(
        "stat_id", "game_id", *GAME_COLUMNS, "team_id", "player_name",
        F.col("pts").alias("points"), F.col("reb").alias("rebounds"),
        F.col("ast").alias("assists"), F.col("stl").alias("steals"))
    return merge.replace_if_changed(spark, report, f"{store}/report", "stat_id")


def report_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """``after`` with a column ``change``: whether each row is new, changed or the same since
    ``before``."""
    old = before.select(F.struct(*after.columns).alias("old"))
    new = after.select(F.struct(*after.columns).alias("new"))
    change = (F.when(F.col("old").isNull(), "new")
              .when(F.col("old").eqNullSafe(F.col("new")), "same").otherwise("changed"))
    return new.join(old, F.col("new.stat_id").eqNullSafe(F.col("old.stat_id")), "left").select(
        "new.*", change.alias("change"))
