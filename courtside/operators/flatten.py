"""Flat rows of every landed record occurrence, repeats kept."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.columns import player_full_name
from courtside.operators.records import explode_records

FLAT_GAME_COLUMNS = (
    "game_id", "home_team_name", "home_team_id", "home_team_score",
    "visitor_team_name", "visitor_team_id", "visitor_team_score",
)


def flatten_games(game_pages: DataFrame) -> DataFrame:
    """One seven-column row per game record of every row whose data is present, repeated
    rows and repeated games included."""
    recs = explode_records(
        game_pages.where(F.col("data").isNotNull()),
        {
            "game_id": "id",
            "home_team_name": "home_team.full_name",
            "home_team_id": "home_team.id",
            "home_team_score": "home_team_score",
            "visitor_team_name": "visitor_team.full_name",
            "visitor_team_id": "visitor_team.id",
            "visitor_team_score": "visitor_team_score",
        },
        keep=(),
    )
    return recs.select(*FLAT_GAME_COLUMNS)


def flatten_stats(game_pages_or_stat_pages: DataFrame) -> DataFrame:
    """One row per box-score line of every row whose data is present: game, team (the line's
    own team, never the player's current team), player, full name and points."""
    recs = explode_records(
        game_pages_or_stat_pages.where(F.col("data").isNotNull()),
        {
            "game_id": "game.id",
            "team_id": "team.id",
            "player_id": "player.id",
            "first_name": "player.first_name",
            "last_name": "player.last_name",
            "pts": "pts",
        },
        keep=(),
    )
    return recs.select(
        "game_id",
        "team_id",
        "player_id",
        player_full_name("first_name", "last_name").alias("player_name"),
        F.col("pts").cast("int").alias("points"),
    )
