"""Elo team ratings, updated game by game through every final game in date order.

An Elo update depends on both teams' ratings just before the game, and the league's teams
are all connected through the games they play, so the ratings are one sequential chain.
The update is not associative, which rules out a parallel scan.  The job therefore splits
the ordered games into chunks of bounded size with a range partitioning, stores them once,
and applies the chunks in order: each step is one task that receives its chunk and the
current ratings (one small row per team) and returns the ratings after the chunk.  No task
ever holds more than one chunk, however many games there are; the number of steps grows
with the number of games.
"""

from __future__ import annotations

import math
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators.current import current_games, final_games
from courtside.session import new_output_dir

# The per-chunk step runs in Python on the executors; ship it by value so executors need
# nothing of this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

START = 1500.0
K = 20.0

RATING_DDL = "team_id BIGINT, rating DOUBLE, games BIGINT"


def ordered_final_games(game_pages: DataFrame) -> DataFrame:
    """Final games with the home side's result s (1 win, 0 loss, 0.5 tie), in processing
    order: date (first ten characters of ``date``), then game id."""
    games = final_games(current_games(game_pages, [
        "status", "game_date", "home_team_id", "visitor_team_id", "home_team_score",
        "visitor_team_score"]))
    s = (F.when(F.col("home_team_score") > F.col("visitor_team_score"), 1.0)
         .when(F.col("home_team_score") < F.col("visitor_team_score"), 0.0).otherwise(0.5))
    return games.select("game_date", "game_id", "home_team_id", "visitor_team_id", s.alias("s"))


def apply_games(ratings: pd.DataFrame, games: pd.DataFrame, start: float = START,
                k: float = K) -> pd.DataFrame:
    """Ratings after playing ``games`` (sorted by date, then id) from ``ratings``."""
    rating = dict(zip(ratings["team_id"], ratings["rating"]))
    played = dict(zip(ratings["team_id"], ratings["games"]))
    games = games.sort_values(["game_date", "game_id"], na_position="first")
    for h, v, s in zip(games["home_team_id"], games["visitor_team_id"], games["s"]):
        rh, rv = rating.get(h, start), rating.get(v, start)
        e = 1.0 / (1.0 + math.pow(10.0, (rv - rh) / 400.0))
        delta = k * (s - e)
        rating[h] = rh + delta
        rating[v] = rv - delta
        played[h] = played.get(h, 0) + 1
        played[v] = played.get(v, 0) + 1
    teams = sorted(rating)
    return pd.DataFrame({"team_id": pd.Series(teams, dtype="int64"),
                         "rating": pd.Series([rating[t] for t in teams], dtype="float64"),
                         "games": pd.Series([played[t] for t in teams], dtype="int64")})


def elo_ratings(spark: SparkSession, game_pages: DataFrame, chunk_rows: int = 1_000_000,
                start: float = START, k: float = K) -> DataFrame:
    """Each team's rating after its last final game, and its number of final games."""
    games = ordered_final_games(game_pages)
    total = games.count()
    chunks = max(1, math.ceil(total / chunk_rows))
    path = new_output_dir(spark, "elo_games")
    (games.repartitionByRange(chunks, "game_date", "game_id")
     .withColumn("chunk", F.spark_partition_id())
     .write.partitionBy("chunk").parquet(path))
    stored = spark.read.parquet(path)
    present = sorted(r.chunk for r in stored.select("chunk").distinct().collect())

    ratings = spark.createDataFrame([], RATING_DDL)

    def step(key, chunk_games: pd.DataFrame, current: pd.DataFrame) -> pd.DataFrame:
        return apply_games(current[["team_id", "rating", "games"]], chunk_games, start, k)

    for c in present:
        chunk = stored.where(F.col("chunk") == c)
        state = ratings.withColumn("chunk", F.lit(c))
        nxt = chunk.groupBy("chunk").cogroup(state.groupBy("chunk")).applyInPandas(step, RATING_DDL)
        out = new_output_dir(spark, f"elo_ratings/{c:06d}")
        nxt.write.parquet(out)
        ratings = spark.read.parquet(out)
    return ratings


GAME_RATING_DDL = "game_id BIGINT, home_team_id BIGINT, visitor_team_id BIGINT, home_rating DOUBLE, visitor_rating DOUBLE, home_win_expectancy DOUBLE"
_STEP_DDL = (f"kind STRING, team_id BIGINT, rating DOUBLE, games BIGINT, {GAME_RATING_DDL}")


def _rate_games(ratings: pd.DataFrame, games: pd.DataFrame, start: float, k: float) -> pd.DataFrame:
    """Ratings of both teams before each game of the chunk, and the ratings after it."""
    rating = dict(zip(ratings["team_id"], ratings["rating"]))
    played = dict(zip(ratings["team_id"], ratings["games"]))
    rows = []
    games = games.sort_values(["game_date", "game_id"], na_position="first")
    for g, h, v, s in zip(games["game_id"], games["home_team_id"], games["visitor_team_id"], games["s"]):
        rh, rv = rating.get(h, start), rating.get(v, start)
        e = 1.0 / (1.0 + math.pow(10.0, (rv - rh) / 400.0))
        rows.append(("game", None, None, None, g, h, v, rh, rv, e))
        rating[h], rating[v] = rh + k * (s - e), rv - k * (s - e)
        played[h], played[v] = played.get(h, 0) + 1, played.get(v, 0) + 1
    rows += [("team", t, rating[t], played[t], None, None, None, None, None, None) for t in sorted(rating)]
    cols = ["kind", "team_id", "rating", "games", "game_id", "home_team_id", "visitor_team_id",
            "home_rating", "visitor_rating", "home_win_expectancy"]
    out = pd.DataFrame(rows, columns=cols)
    for c in ("team_id", "games", "game_id", "home_team_id", "visitor_team_id"):
        out[c] = out[c].astype("Int64")
    for c in ("rating", "home_rating", "visitor_rating", "home_win_expectancy"):
        out[c] = out[c].astype("float64")
    return out


def elo_game_ratings(spark: SparkSession, game_pages: DataFrame, chunk_rows: int = 1_000_000,
                     start: float = START, k: float = K) -> DataFrame:
    """Both teams' Elo ratings just before every final game, and the home side's expected
    score from them; computed chunk by chunk like ``elo_ratings``, each step writing its
    games' rows and carrying the per-team ratings to the next step."""
    games = ordered_final_games(game_pages)
    chunks = max(1, math.ceil(games.count() / chunk_rows))
    path = new_output_dir(spark, "elo_games")
    (games.repartitionByRange(chunks, "game_date", "game_id")
     .withColumn("chunk", F.spark_partition_id())
     .write.partitionBy("chunk").parquet(path))
    stored = spark.read.parquet(path)
    present = sorted(r.chunk for r in stored.select("chunk").distinct().collect())
    out = new_output_dir(spark, "elo_game_ratings")
    ratings = spark.createDataFrame([], RATING_DDL)

    def step(key, chunk_games: pd.DataFrame, current: pd.DataFrame) -> pd.DataFrame:
        return _rate_games(current[["team_id", "rating", "games"]], chunk_games, start, k)

    for c in present:
        state = ratings.withColumn("chunk", F.lit(c))
        result = stored.where(F.col("chunk") == c).groupBy("chunk") \
            .cogroup(state.groupBy("chunk")).applyInPandas(step, _STEP_DDL)
        result.withColumn("chunk", F.lit(c)).write.partitionBy("kind").parquet(f"{out}/step={c:06d}")
        written = spark.read.parquet(f"{out}/step={c:06d}")
        ratings = written.where(F.col("kind") == "team").select("team_id", "rating", "games")
    if not present:
        return spark.createDataFrame([], GAME_RATING_DDL)
    all_steps = spark.read.option("basePath", out).parquet(out)
    return all_steps.where(F.col("kind") == "game").select(*[f.split()[0] for f in GAME_RATING_DDL.split(", ")])
