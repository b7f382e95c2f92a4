"""Outstanding single-game performances."""

from __future__ import annotations

from pyspark.sql import DataFrame

from courtside.operators.current import current_lines
from courtside.operators.skyline import skyline

JUDGED = ("pts", "reb", "ast")


def unbeaten_performances(stat_pages: DataFrame) -> DataFrame:
    """Current lines that no other line of the season beats in points, rebounds and assists at
    once.  Equal lines don't beat each other, and lines with a null in any of them are left out."""
    lines = current_lines(stat_pages, ["season", "game_id", "player_id", *JUDGED]) \
        .na.drop(subset=["season", *JUDGED])
    best = skyline(lines, "season", JUDGED)
    return lines.join(best, ["season", *JUDGED], "left_semi").select(
        "stat_id", "season", "game_id", "player_id", *JUDGED)
