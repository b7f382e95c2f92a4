"""A model of whether the home team wins, from both teams' form before the game.

Form is computed from each team's earlier final games only (a window that ends at the
previous game), so no feature sees the game it predicts.  The model is Spark ML's logistic
regression; it trains on every season but the latest and is judged on the latest one, a
split by time that mirrors predicting games not yet played.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.operators.current import current_games, final_games
from courtside.operators.ordered import (
    HOT_KEY_ROWS, global_order, group_starts, same_group, split_hot_keys, sums_before)
from courtside.session import cut_lineage

FORM_GAMES = 10
FEATURES = (
    "home_win_share", "home_margin", "home_season_win_share", "home_history",
    "visitor_win_share", "visitor_margin", "visitor_season_win_share", "visitor_history",
)


def _final_sides(game_pages: DataFrame) -> DataFrame:
    games = final_games(current_games(game_pages, [
        "status", "season", "game_date", "home_team_id", "visitor_team_id", "home_team_score",
        "visitor_team_score"]))
    return games.select("game_id", "season", "game_date", F.inline(F.array(
        F.struct(F.lit("home").alias("side"), F.col("home_team_id").alias("team_id"),
                 (F.col("home_team_score") - F.col("visitor_team_score")).alias("margin")),
        F.struct(F.lit("visitor").alias("side"), F.col("visitor_team_id").alias("team_id"),
                 (F.col("visitor_team_score") - F.col("home_team_score")).alias("margin")),
    ))).withColumn("won", (F.col("margin") > 0).cast("double"))


def team_form(game_pages: DataFrame, form_games: int = FORM_GAMES, method: str = "auto",
              hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Per final game and side: the team's win share and mean margin over its previous
    ``form_games`` final games, its season-to-date win share, and its number of earlier
    games.  Values are null before a team's first game (of the season, for the season share).

    ``method="window"`` uses windows per team and per team and season.  ``method="ordered"``
    works on positions in one total order of all team games (see
    ``courtside.operators.ordered``), so a team with a huge share of the games is spread
    over many tasks.  ``method="auto"`` (the default) sends teams with more than ``hot_rows``
    games the ordered way and the rest through the windows.
    """
    return _form(_final_sides(game_pages), form_games, method, hot_rows)


def _form(sides: DataFrame, form_games: int, method: str, hot_rows: int) -> DataFrame:
    if method == "auto":
        sides = cut_lineage(sides.sparkSession, sides, "team_sides")
        cold, hot = split_hot_keys(sides, ["team_id"], hot_rows)
        if hot is None:
            return _form(cold, form_games, "window", hot_rows)
        return _form(cold, form_games, "window", hot_rows).unionByName(
            _form(hot, form_games, "ordered", hot_rows))
    if method == "window":
        order = Window.partitionBy("team_id").orderBy("game_date", "game_id")
        recent = order.rowsBetween(-form_games, -1)
        season = Window.partitionBy("team_id", "season").orderBy("game_date", "game_id") \
            .rowsBetween(Window.unboundedPreceding, -1)
        return sides.select(
            "game_id", "side", "team_id",
            F.avg("won").over(recent).alias("win_share"),
            F.avg(F.col("margin").cast("double")).over(recent).alias("margin"),
            F.avg("won").over(season).alias("season_win_share"),
            F.count(F.lit(1)).over(order.rowsBetween(Window.unboundedPreceding, -1))
            .cast("double").alias("history"),
        )
    base = sides.select("game_id", "side", "team_id", "season", "game_date", "won",
                        F.col("margin").cast("double").alias("margin"))
    # Career order: recent form and history.
    career = global_order(base, ["team_id", "game_date", "game_id", "side"])
    starts = group_starts(career, ["team_id"])
    members = career.select(F.explode(F.sequence(F.col("_g") + 1, F.col("_g") + form_games)).alias("_t"),
                            F.col("team_id").alias("_team"), F.col("won").alias("_won"),
                            F.col("margin").alias("_margin"))
    recent = career.join(members, (career["_g"] == members["_t"]) & career["team_id"].eqNullSafe(members["_team"])) \
        .groupBy("game_id", "side").agg(F.avg("_won").alias("win_share"), F.avg("_margin").alias("margin"))
    history = _with_start(career, starts, ["team_id"]).select(
        "game_id", "side", "team_id", (F.col("_g") - F.col("_start")).cast("double").alias("history"))
    # Season order: season-to-date win share from prefix sums of wins.
    by_season = sums_before(global_order(base, ["team_id", "season", "game_date", "game_id", "side"]), ["won"])
    s_starts = group_starts(by_season, ["team_id", "season"], ["won_before"])
    earlier = F.col("_g") - F.col("_start")
    season_share = _with_start(by_season, s_starts, ["team_id", "season"]).select(
        "game_id", "side",
        F.when(earlier > 0, (F.col("won_before") - F.col("_start_won_before")) / earlier)
        .alias("season_win_share"))
    return history.join(recent, ["game_id", "side"], "left").join(season_share, ["game_id", "side"]) \
        .select("game_id", "side", "team_id", "win_share", "margin", "season_win_share", "history")


def _with_start(rows: DataFrame, starts: DataFrame, group: list[str]) -> DataFrame:
    """``rows`` with the start columns of their group; null keys form groups too."""
    starts = starts.withColumnsRenamed({c: f"_of_{c}" for c in group})
    return rows.join(starts, same_group([F.col(c) for c in group], [F.col(f"_of_{c}") for c in group]))


def game_features(game_pages: DataFrame, form_games: int = FORM_GAMES) -> DataFrame:
    """One row per decided final game: both sides' form and the label ``home_won``."""
    games = final_games(current_games(game_pages, [
        "status", "season", "home_team_id", "visitor_team_id", "home_team_score",
        "visitor_team_score"])).where(F.col("home_team_score") != F.col("visitor_team_score"))
    form = team_form(game_pages, form_games)

    def side(name):
        f = form.where(F.col("side") == name)
        return f.select("game_id", *[F.coalesce(F.col(c), F.lit(default)).alias(f"{name}_{c}")
                                     for c, default in (("win_share", 0.5), ("margin", 0.0),
                                                        ("season_win_share", 0.5), ("history", 0.0))])
    feats = games.join(side("home"), "game_id").join(side("visitor"), "game_id")
    return feats.select("game_id", "season", "home_team_id", "visitor_team_id", *FEATURES,
                        (F.col("home_team_score") > F.col("visitor_team_score")).cast("double")
                        .alias("home_won"))


def train_home_win_model(features: DataFrame, test_season: int | None = None):
    """Fit on seasons before ``test_season`` (default: the latest) and score that season.
    Returns (fitted pipeline, scored held-out games)."""
    if test_season is None:
        test_season = features.agg(F.max("season")).first()[0]
    train = features.where(F.col("season") < test_season)
    test = features.where(F.col("season") == test_season)
    if train.isEmpty():
        raise ValueError(f"no decided final games before season {test_season} to train on")
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="home_won", maxIter=50, regParam=0.01),
    ])
    model = pipeline.fit(train)
    scored = model.transform(test).select(
        "game_id", "season", "home_team_id", "visitor_team_id", *FEATURES,
        vector_to_array("probability")[1].alias("p_home_win"),
        F.col("prediction").alias("predicted"), "home_won")
    return model, scored


def home_win_model(game_pages: DataFrame) -> DataFrame:
    """Held-out predictions of the latest season from a model trained on earlier ones."""
    # Fitting reads the features many times: compute them once.
    features = cut_lineage(game_pages.sparkSession, game_features(game_pages), "game_features")
    _, scored = train_home_win_model(features)
    return scored
