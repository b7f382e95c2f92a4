"""Team ratings that take the strength of the schedule into account."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators.current import current_games, final_games
from courtside.plans.games import _sides
from courtside.session import cut_lineage

# Rounds after which a rating has settled, and rounds between two written tables.
ROUNDS, ROUNDS_PER_WRITE = 20, 5


def team_schedule_ratings(game_pages: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Rate every team in every season by its scoring margin and its opponents' ratings.

    All ratings start at 0.  In each round every rating moves halfway to the mean, over the
    team's final games, of its margin plus the opponent's rating.  Games without a season, a
    team or a score are left out.

    Games collapse into one row per pair of teams first, so a round joins and sums pairs,
    whatever the number of games.  A round is linear in the ratings before it; a team's own
    rating enters as a pair with itself, so each round reads the last ratings only once.
    """
    spark = game_pages.sparkSession
    needed = ["season", "home_team_id", "visitor_team_id", "home_team_score", "visitor_team_score"]
    games = final_games(current_games(game_pages, ["status", "home_team_name", "visitor_team_name", *needed]))
    sides = _sides(games.na.drop(subset=needed).where("home_team_id <> visitor_team_id"), ["season"])
    pairs = cut_lineage(spark, sides.groupBy("season", "team_id", "opponent_id").agg(
        F.count(F.lit(1)).alias("met"),
        F.sum(F.col("points") - F.col("opponent_points")).alias("margin"),
    ), "schedule_pairs")
    teams = pairs.groupBy("season", "team_id").agg(
        F.sum("met").alias("games"), (F.sum("margin") / F.sum("met")).alias("avg_margin"))

    half = F.lit(0.5)
    own = teams.select("season", "team_id", F.col("team_id").alias("other_id"), half.alias("share"),
                       (half * F.col("avg_margin")).alias("push"))
    others = pairs.join(teams, ["season", "team_id"]).select(
        "season", "team_id", F.col("opponent_id").alias("other_id"),
        (half * F.col("met") / F.col("games")).alias("share"), F.lit(0.0).alias("push"))
    links = cut_lineage(spark, own.unionByName(others), "schedule_links")

    ratings = teams.select("season", "team_id", F.lit(0.0).alias("rating"))
    for done in range(1, rounds + 1):
        before = ratings.withColumnRenamed("team_id", "other_id")
        ratings = links.join(before, ["season", "other_id"]).groupBy("season", "team_id").agg(
            F.sum(F.col("share") * F.col("rating") + F.col("push")).alias("rating"))
        if done % ROUNDS_PER_WRITE == 0:
            ratings = cut_lineage(spark, ratings, "schedule_ratings")
    return teams.join(ratings, ["season", "team_id"]).select(
        "season", "team_id", "games", "avg_margin", "rating")
