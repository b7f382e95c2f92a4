"""What was known of a game when its box score was fetched."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators.current import game_records, line_records
from courtside.operators.ordered import carry_forward, global_order

STATE = {"game_status": "status", "home_team_score": "home_team_score", "visitor_team_score": "visitor_team_score"}
PAGE = ("crawl_id", "feed", "page", "fetched_at")


def box_score_game_state(game_pages: DataFrame, stat_pages: DataFrame) -> DataFrame:
    """Every distinct landed line with the state its game had in the latest fetch at or before.

    States and lines are put into one order of game and time, and each line takes the last state
    before it.  The order is cut into ranges, not by game, so a game that was fetched very often
    is spread over many tasks.
    """
    lines = line_records(stat_pages, ["game_id"], PAGE).select("stat_id", "game_id", *PAGE).distinct()
    # Of several states fetched at one moment only the last counts.
    last = F.max_by(F.struct(*STATE.values()), F.struct("crawl_id", "feed", "page"))
    states = game_records(game_pages, list(STATE.values())).where("game_id is not null") \
        .groupBy("game_id", "fetched_at").agg(last.alias("_s")) \
        .select("game_id", "fetched_at", F.struct("game_id", "fetched_at", "_s.*").alias("state"))
    events = lines.withColumn("is_line", F.lit(True)).unionByName(
        states.withColumn("is_line", F.lit(False)), allowMissingColumns=True)
    ordered = global_order(events, ["game_id", "fetched_at", "is_line", "stat_id", "crawl_id", "feed", "page"])
    found = F.col("state_last.game_id") == F.col("game_id")
    return carry_forward(ordered, "state").where("is_line").select(
        "stat_id", "game_id", *PAGE,
        *[F.when(found, F.col(f"state_last.{field}")).alias(name) for name, field in STATE.items()],
        F.when(found, F.col("state_last.fetched_at")).alias("state_fetched_at"))
