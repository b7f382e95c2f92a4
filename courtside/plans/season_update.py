"""A season's team report that is run again and again and fetches only what has changed.

Everything that a run needs to know of the runs before lies in one store folder: ``games``, the
selected games as the last run saw them; ``lines``, their box-score lines with the run that
fetched them; and what was landed on the way, ``game_pages``, ``stat_pages`` and ``requests``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside import schemas
from courtside.operators.current import current_games, current_lines
from courtside.operators.merge import committed_versions, read_stored, replace_table
from courtside.plans.acquisition import land_feeds
from courtside.session import cut_lineage
from courtside.sources import fetch
from courtside.sources.files import csv_sink

STATE = ("status", "home_team_score", "visitor_team_score")


def changed_games(games: DataFrame, before: DataFrame | None) -> DataFrame:
    """Ids of the games that were not there before, or whose status or a score is another."""
    if before is None:
        return games.select("game_id")
    known = before.select(F.col("game_id").alias("known_id"), F.struct(*STATE).alias("known"))
    return games.join(known, F.col("game_id") == F.col("known_id"), "left") \
        .where(F.col("known_id").isNull() | ~F.struct(*STATE).eqNullSafe(F.col("known"))).select("game_id")


def update_season_report(spark: SparkSession, season: int, team_ids: Sequence[int], transport: Callable,
                         crawl_id: int, store: str, report_path: str, **options) -> DataFrame:
    """Bring the report of the teams' games of a season up to date, and write it as CSV.

    Fetches the team feeds, compares their games with those of the last run in ``store`` and
    requests box scores only of new and changed games, whose lines replace the stored ones.
    Returns one row per line of a selected game, with the ``run`` (1, 2, ...) that last asked for
    its game.  A refused request fails the run; the next one starts from the same state.
    """
    landing = {"log_path": f"{store}/requests", **options}
    teams = spark.createDataFrame([(season, team) for team in team_ids], "season BIGINT, team_id BIGINT")
    pages = land_feeds(spark, fetch.team_season_feeds(teams), transport, schemas.GAME_BODY_SCHEMA, crawl_id,
                       "season_update/games", f"{store}/game_pages", **landing)
    games = cut_lineage(spark, current_games(pages, [*STATE, "home_team_name", "visitor_team_name"]), "season_games")

    run = (committed_versions(spark, f"{store}/games") or [0])[-1] + 1
    changed = cut_lineage(spark, changed_games(games, read_stored(spark, f"{store}/games")), "changed_games")
    lines = read_stored(spark, f"{store}/lines")
    if lines is None or not changed.isEmpty():
        feeds = fetch.game_box_score_feeds(changed.withColumn("season", F.lit(season)))
        stats = land_feeds(spark, feeds, transport, schemas.STAT_BODY_SCHEMA, crawl_id, "season_update/stats",
                           f"{store}/stat_pages", **landing)
        new = current_lines(stats, ["game_id", "team_id", "player_id", "player_name", "pts"]) \
            .withColumn("run", F.lit(run))
        kept = new if lines is None else lines.join(changed, "game_id", "left_anti").unionByName(new)
        lines = replace_table(spark, kept, f"{store}/lines")
    # The games are stored last: until then a lost run counts as not done.
    replace_table(spark, games, f"{store}/games")
    report = cut_lineage(spark, games.join(lines, "game_id").select(
        "stat_id", "game_id", "home_team_name", "home_team_score", "visitor_team_name", "visitor_team_score",
        "team_id", "player_id", "player_name", F.col("pts").alias("points"), "run"), "season_report")
    csv_sink(report, report_path, header=True)
    return report
