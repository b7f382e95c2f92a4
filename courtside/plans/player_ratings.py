"""Players' effect on the scoring margin, by ridge regression over each season's games."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.columns import minutes_seconds
from courtside.operators.current import current_games, current_lines, final_games
from courtside.operators.ordered import global_order
from courtside.session import cut_lineage

#: Weight of the squared ratings against the squared errors.
RIDGE = 20.0

#: Seconds played that a weight of one stands for: the regular length of a game.
GAME_SECONDS = 2880


def played_shares(game_pages: DataFrame, stat_pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Final games with their home margin, and each player's signed share of a game played in
    them: positive for the home side, negative for the visitors."""
    games = final_games(current_games(game_pages, [
        "season", "status", "home_team_id", "visitor_team_id", "home_team_score", "visitor_team_score"])) \
        .withColumn("margin", (F.col("home_team_score") - F.col("visitor_team_score")).cast("double")) \
        .where("season is not null and margin is not null")
    side = F.when(F.col("team_id") == F.col("home_team_id"), 1.0).when(F.col("team_id") == F.col("visitor_team_id"), -1.0)
    share = side * minutes_seconds("min") / GAME_SECONDS
    shares = current_lines(stat_pages, ["game_id", "team_id", "player_id", "min"]).where("player_id is not null") \
        .join(games, "game_id").withColumn("share", share).where("share <> 0") \
        .groupBy("season", "game_id", "player_id").agg(F.sum("share").alias("share"))
    return games.select("season", "game_id", "margin"), shares


def fit_season(games: DataFrame, players: int, n: int, spread: float) -> Sequence[float]:
    """One rating per player number, from ``margin`` and ``places, shares`` of each game.

    The home advantage is the intercept, which is not penalised.  Spark divides the penalty by
    the number of games and scales it by the labels' spread, so the given one makes up for both.
    """
    vector = F.udf(lambda places, shares: SparseVector(players, places or [], shares or []), VectorUDT())
    rows = games.select(F.col("margin").alias("label"), vector("places", "shares").alias("features")).persist()
    model = LinearRegression(solver="l-bfgs", standardization=False, regParam=RIDGE / n * spread, elasticNetParam=0.0,
                             tol=1e-9, maxIter=500).fit(rows)
    rows.unpersist()
    return model.coefficients.toArray().tolist()


def player_margin_ratings(game_pages: DataFrame, stat_pages: DataFrame) -> DataFrame:
    """Rate every player of every season by the margin that a whole game of theirs is worth.

    Per season the ratings and one home advantage minimise the squared errors of all final
    games' margins plus ``RIDGE`` times the squared ratings.  Games stay distributed; the driver
    holds one number per player of a season.  Returns ``season, player_id, games, rating``.
    """
    spark = game_pages.sparkSession
    games, shares = played_shares(game_pages, stat_pages)
    games, shares = cut_lineage(spark, games, "rated_games"), cut_lineage(spark, shares, "played_shares")
    players = global_order(shares.groupBy("season", "player_id").agg(F.count(F.lit(1)).alias("games")),
                           ["season", "player_id"])
    starts = players.groupBy("season").agg(F.min("_g").alias("start"), F.count(F.lit(1)).alias("players"))
    numbered = players.join(F.broadcast(starts), "season").withColumn("place", (F.col("_g") - F.col("start")).cast("int"))
    numbered = cut_lineage(spark, numbered.select("season", "player_id", "games", "place"), "numbered_players")
    lineups = shares.join(numbered, ["season", "player_id"]).groupBy("game_id").agg(
        F.sort_array(F.collect_list(F.struct("place", "share"))).alias("_l"))
    designs = cut_lineage(spark, games.join(lineups, "game_id", "left").select(
        "season", "margin", F.col("_l.place").alias("places"), F.col("_l.share").alias("shares")), "rating_designs")

    ratings = spark.createDataFrame([], "season BIGINT, place INT, rating DOUBLE")
    per_season = games.groupBy("season").agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("margin").alias("spread"))
    for season, n, spread, size in per_season.join(starts, "season").select("season", "n", "spread", "players").collect():
        # Equal margins are all home advantage.
        found = fit_season(designs.where(F.col("season") == season), size, n, spread) if spread else [0.0] * size
        ratings = ratings.unionByName(spark.createDataFrame(
            [(season, place, rating) for place, rating in enumerate(found)], ratings.schema))
    return numbered.join(ratings, ["season", "place"]).select("season", "player_id", "games", "rating")
