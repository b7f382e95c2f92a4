"""Team season ratios from the players' box-score lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.operators.current import current_lines

TOTALS = ("fgm", "fg3m", "fga", "fta", "ftm", "turnover", "oreb", "dreb")


def _ratio(over: Column, under: Column) -> Column:
    return F.when(under != 0, over / under)


def _factors(own: str, other: str, prefix: str) -> list[Column]:
    t = {c: F.col(f"{own}{c}") for c in TOTALS}
    return [
        _ratio(t["fgm"] + 0.5 * t["fg3m"], t["fga"]).alias(f"{prefix}efg_pct"),
        _ratio(t["turnover"], t["fga"] + 0.44 * t["fta"] + t["turnover"]).alias(f"{prefix}tov_pct"),
        _ratio(t["oreb"], t["oreb"] + F.col(f"{other}dreb")).alias(f"{prefix}oreb_pct"),
        _ratio(t["ftm"], t["fga"]).alias(f"{prefix}ft_rate"),
    ]


def team_four_factors(stat_pages: DataFrame) -> DataFrame:
    """Shooting, turnovers, rebounding and free throws of every team and its opponents.

    A game counts if its lines name exactly two teams.  Each side's totals are summed before the
    two meet, so the join carries one row per game.
    """
    lines = current_lines(stat_pages, ["game_id", "season", "team_id", *TOTALS]).dropna(
        subset=["game_id", "season", "team_id"])
    sides = lines.groupBy("game_id", "season", "team_id").agg(
        F.struct("team_id", *[F.sum(F.coalesce(F.col(c), F.lit(0))).alias(c) for c in TOTALS]).alias("side"))
    games = sides.groupBy("game_id", "season").agg(F.count("*").alias("n"), F.min("side").alias("a"),
                                                   F.max("side").alias("b")).where("n = 2")
    both = games.select("season", F.explode(F.array(
        F.struct(F.col("a").alias("own"), F.col("b").alias("opp")),
        F.struct(F.col("b").alias("own"), F.col("a").alias("opp")))).alias("m"))
    sums = both.groupBy(F.col("m.own.team_id").alias("team_id"), "season").agg(
        F.count("*").alias("games"),
        *[F.sum(f"m.{side}.{c}").alias(f"{side}_{c}") for side in ("own", "opp") for c in TOTALS])
    return sums.select("team_id", "season", "games", *_factors("own_", "opp_", ""),
                       *_factors("opp_", "own_", "opp_"))
