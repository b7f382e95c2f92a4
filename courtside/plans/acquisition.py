"""Acquisition jobs: fetch feeds from the remote API and land them as page rows.

Each job builds its feed table with Spark (from the previous landings or the users' lists) and
fetches through a transport on the executors.  A job lands all pages or none: if a page can't be
fetched, for whatever reason, it fails and names the page.  What it lands:

- ``pages_path``: page rows with the declared fields, in the layout of the landing tables,
- ``bodies_path``: the whole bodies, with every field the API sent,
- ``log_path``: the request log, which is kept of failed runs too.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside import schemas
from courtside.functions.columns import feed_value
from courtside.operators.current import current_games
from courtside.operators.shape import split_key_list
from courtside.plans.lists import first_team_ids, listed_ids
from courtside.sources import fetch


def land_feeds(spark: SparkSession, feeds: DataFrame, transport: Callable, body_schema: str, crawl_id: int,
               name: str, pages_path: str | None = None, log_path: str | None = None,
               bodies_path: str | None = None, max_pages: int | None = None, **options) -> DataFrame:
    """Fetch every page of the feeds (endpoint, feed) and land them; returns the page rows."""
    responses = fetch.fetch_feeds(spark, feeds, transport, body_schema, name, max_pages, **options)
    if log_path:
        fetch.request_log(responses, crawl_id).write.mode("append").parquet(log_path)
    # Parquet's statistics skip the responses where every last answer was a page.
    unanswered = responses.where(F.col("final") & ~F.col("http_status").eqNullSafe(200))
    fetch.require_all_pages(fetch.request_log(unanswered, crawl_id), refused=True)
    landed = fetch.land_responses(responses, body_schema, crawl_id)
    if pages_path:
        landed.write.mode("append").parquet(pages_path)
    if bodies_path:
        fetch.landed_bodies(responses, crawl_id).write.mode("append").parquet(bodies_path)
    return landed


def _with_records(landed: DataFrame) -> DataFrame:
    """Landed pages that hold a record, with the feed's total and the page's ``ids`` in order."""
    return landed.where(F.size("data") > 0).select(
        "*", F.col("meta.total_count").alias("total_count"), F.col("data.id").alias("ids"))


def land_all_games(spark: SparkSession, transport: Callable, crawl_id: int, **options) -> DataFrame:
    """Fetch every page of the unfiltered game feed and land it.

    Returns one row per page with games: ``crawl_id, feed, page, total_pages, total_count`` and
    the page's ``game_ids`` in order.
    """
    landed = land_feeds(spark, fetch.all_games_feed(spark), transport, schemas.GAME_BODY_SCHEMA, crawl_id,
                        "all_games_landing", **options)
    return _with_records(landed).select(
        "crawl_id", "feed", "page", F.col("meta.total_pages").alias("total_pages"), "total_count",
        F.col("ids").alias("game_ids"))


def watchlist_team_feeds(watchlists: DataFrame, game_pages: DataFrame) -> DataFrame:
    """The season feeds of every team named on a watchlist, names resolved exactly against
    the unfiltered game feed (first occurrence wins); each (season, team) once."""
    ids = first_team_ids(game_pages).withColumnRenamed("full_name", "team_name")
    teams = watchlists.join(ids, "team_name").select("season", "team_id")
    return fetch.team_season_feeds(teams.where("season is not null and team_id is not null"))


def land_team_feeds(spark: SparkSession, watchlists: DataFrame, game_pages: DataFrame,
                    transport: Callable, crawl_id: int, **options) -> DataFrame:
    """Fetch all pages of one season's games of each watchlist team and land them.

    Returns ``feed, page, total_count, game_ids`` of every page with games.
    """
    landed = land_feeds(spark, watchlist_team_feeds(watchlists, game_pages), transport,
                        schemas.GAME_BODY_SCHEMA, crawl_id, "team_feed_landing", **options)
    return _with_records(landed).select("feed", "page", "total_count", F.col("ids").alias("game_ids"))


def land_team_id_list(spark: SparkSession, team_ids: str, season: int, transport: Callable,
                      crawl_id: int, pages_path: str | None = None, **options) -> DataFrame:
    """Fetch one season's games of every team in a comma-separated id list and land them.

    Returns one row per landed page with games: ``team_id, feed, page, total_count`` and the
    page's ``game_ids`` in order.  An entry that is no number fails the run.
    """
    given = spark.createDataFrame([(season, team_ids)], "season BIGINT, ids STRING")
    teams = split_key_list(given, "ids", "team_id").withColumn("team_id", F.col("team_id").cast("bigint"))
    landed = land_feeds(spark, fetch.team_season_feeds(teams), transport, schemas.GAME_BODY_SCHEMA, crawl_id,
                        "team_id_list_landing", pages_path, **options)
    return _with_records(landed).select(
        feed_value("feed", "team_ids[]").alias("team_id"), "feed", "page", "total_count",
        F.col("ids").alias("game_ids"))


def listed_game_feeds(id_lists: DataFrame, game_pages: DataFrame) -> DataFrame:
    """Box-score feeds of every distinct listed game, with the game's season when a landed
    game page knows it."""
    ids = listed_ids(id_lists).select("game_id")
    seasons = current_games(game_pages, ["season"])
    return fetch.game_box_score_feeds(ids.join(seasons, "game_id", "left"))


def land_box_scores(spark: SparkSession, id_lists: DataFrame, game_pages: DataFrame,
                    transport: Callable, crawl_id: int, **options) -> DataFrame:
    """Fetch the box-score pages of each listed game, once per distinct game, and land them.

    Every page is fetched; ``max_pages=1`` keeps only the first page of each game.  Returns
    ``game_id, feed, page, total_count, stat_ids``; a game without lines has page 1 without ids.
    """
    landed = land_feeds(spark, listed_game_feeds(id_lists, game_pages), transport, schemas.STAT_BODY_SCHEMA,
                        crawl_id, "box_score_landing", **options)
    return landed.select(
        feed_value("feed", "game_ids[]").alias("game_id"), "feed", "page",
        F.col("meta.total_count").alias("total_count"), F.col("data.id").alias("stat_ids"))


def next_crawl_id(fetch_log: DataFrame) -> DataFrame:
    """One more than the greatest crawl id in the request log, as a one-row DataFrame."""
    return fetch_log.agg((F.coalesce(F.max("crawl_id"), F.lit(0)) + 1).alias("crawl_id"))


def season_report_for_teams(spark: SparkSession, team_names: DataFrame, season: int,
                    directory_pages: DataFrame, transport: Callable, crawl_id: int,
                    report_path: str, **options) -> DataFrame:
    """Team names and a season to the box-score report, in one run.

    Names resolve exactly against the unfiltered game feed in ``directory_pages``; the
    season feeds of those teams are fetched; every game id they list is fetched from the
    box-score endpoint once; the report joins the two and is written as CSV to ``report_path``,
    which must not exist.  Returns the report.  If any page can't be fetched, the run fails,
    names the pages and writes no report.
    """
    from courtside.plans.reports import box_score_report
    from courtside.sources.files import csv_sink

    ids = first_team_ids(directory_pages).withColumnRenamed("full_name", "team_name")
    teams = team_names.select("team_name").distinct().join(ids, "team_name") \
        .select(F.lit(season).cast("bigint").alias("season"), "team_id")
    games = land_feeds(spark, fetch.team_season_feeds(teams), transport, schemas.GAME_BODY_SCHEMA, crawl_id,
                       "season_report_for_teams/games", **options)
    listed = games.select(F.explode("data.id").alias("game_id")) \
        .distinct().select("game_id", F.lit(season).cast("bigint").alias("season"))
    stats = land_feeds(spark, fetch.game_box_score_feeds(listed), transport, schemas.STAT_BODY_SCHEMA, crawl_id,
                       "season_report_for_teams/stats", **options)
    report = box_score_report(games, stats, season, team_ids=None)
    csv_sink(report, report_path, header=True)
    return report


def resume_crawl(spark: SparkSession, missing: DataFrame, transport: Callable,
                 pages_paths: dict[str, str] | None = None, **options) -> dict[str, DataFrame]:
    """Fetch exactly the pages a stopped crawl still owes and land them under that crawl.

    ``missing`` has ``table_name, crawl_id, feed, page`` (as ``missing_pages_restart``
    lists them); pages that already landed are never requested again.  Returns the newly
    landed rows per page table, appended to ``pages_paths[table]`` when given.
    """
    endpoints = {"game_pages": ("games", schemas.GAME_BODY_SCHEMA),
                 "stat_pages": ("stats", schemas.STAT_BODY_SCHEMA)}
    out = {}
    for table, (endpoint, body_schema) in endpoints.items():
        owed = missing.where(F.col("table_name") == table)
        # Several crawls may owe the same page: it is requested once and lands for each.
        requests = owed.select(F.lit(endpoint).alias("endpoint"), "feed", "page").distinct()
        responses = fetch.fetch_and_store(spark, requests, transport,
                                          f"resume/{table}", **options)
        crawl_of = owed.select("feed", "page", "crawl_id").distinct()
        landed = fetch.land_responses(responses, body_schema, 0).drop("crawl_id") \
            .join(crawl_of, ["feed", "page"]).select("crawl_id", "feed", "page", "fetched_at", "data", "meta")
        if pages_paths and table in pages_paths:
            landed.write.mode("append").parquet(pages_paths[table])
        out[table] = landed
    return out
