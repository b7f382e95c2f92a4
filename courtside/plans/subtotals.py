"""Points with subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators.current import current_lines

#: What a row sums, by the bits of the columns that are summed over.
LEVELS = {0: "player", 1: "team", 3: "season", 7: "total"}


def points_subtotals(stat_pages: DataFrame) -> DataFrame:
    """Current lines and points per player, team and season, with subtotals and the grand total.

    ``level`` says what a row sums, so subtotals are told from lines without a team or player.
    Lines are summed per player first; the subtotals add up those few rows.
    """
    groups = ["season", "team_id", "player_id"]
    players = current_lines(stat_pages, [*groups, "pts"]).groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"), F.sum("pts").alias("pts"))
    summed = players.rollup(*groups).agg(
        F.grouping_id().alias("over"), F.sum("n").alias("lines"), F.coalesce(F.sum("pts"), F.lit(0)).alias("points"))
    level = F.lit(None).cast("string")
    for bits, name in LEVELS.items():
        level = F.when(F.col("over") == bits, name).otherwise(level)
    return summed.select(level.alias("level"), *groups, "lines", "points")
