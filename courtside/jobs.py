"""Runnable jobs: each takes a session and the folder holding the landing tables.

Every job reads the tables it needs with their declared schemas, runs its plan and, where the
job has a side effect (a CSV export, a stored table, a key list), performs it under the
session's shared folder.  It returns the result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators import flatten, merge
from courtside.operators.records import LANDING_ORDER
from courtside.plans import games as plans_games
from courtside.plans import landing as plans_landing
from courtside.plans import lines as plans_lines
from courtside.plans import lists as plans_lists
from courtside.plans import requests as plans_requests
from courtside.plans import reports
from courtside.session import new_output_dir
from courtside.sources import files
from courtside.sources.landed import read_table


def _pages(spark: SparkSession, folder: str):
    return read_table(spark, folder, "game_pages"), read_table(spark, folder, "stat_pages")


def _export(spark: SparkSession, df: DataFrame, name: str, folder: str, header: bool) -> DataFrame:
    """Store the result once, export it as CSV to a new folder, and return the stored table,
    so the caller's reads never recompute the report.  (The CSV itself is not read back:
    Spark's CSV writer trims spaces by default.)"""
    stored = merge.replace_table(spark, df, table_dir(spark, name, folder))
    files.csv_sink(stored, new_output_dir(spark, name), header=header)
    return stored


def box_score_report(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship report, exported as CSV with a header to a new folder."""
    return _export(spark, reports.box_score_report(*_pages(spark, folder)),
                   "box_score_report", folder, header=True)


def box_score_report_distinct_games(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship report with every selected game once, exported as CSV with a header."""
    return _export(spark, reports.box_score_report_distinct_games(*_pages(spark, folder)),
                   "box_score_report_distinct_games", folder, header=True)


def draft_report(spark: SparkSession, folder: str) -> DataFrame:
    """The camelCase draft report, exported as CSV without a header."""
    return _export(spark, reports.draft_report(*_pages(spark, folder)),
                   "draft_report", folder, header=False)


def documented_report(spark: SparkSession, folder: str) -> DataFrame:
    """The documented report (game and team join, real steals), exported as CSV."""
    return _export(spark, reports.documented_report(*_pages(spark, folder)),
                   "documented_report", folder, header=True)


def game_team_join(spark: SparkSession, folder: str) -> DataFrame:
    """Selected games joined to current lines on game and team together."""
    return reports.game_team_join(*_pages(spark, folder))


def player_total_points(spark: SparkSession, folder: str) -> DataFrame:
    """Points per player over the selected games, each game counted once."""
    return reports.player_total_points(*_pages(spark, folder))


def steals_per_game(spark: SparkSession, folder: str) -> DataFrame:
    """Steals recorded in each selected game, from the lines' own steals field."""
    return reports.steals_per_game(*_pages(spark, folder))


def report_store_refresh(spark: SparkSession, folder: str, since: str = "2024-06-01") -> DataFrame:
    """What the landings since a day (UTC) changed in the player report of all seasons.

    Stores the report of the earlier landings, applies the later ones to it and returns the
    stored report with each row's ``change``.  Every call keeps a store of its own;
    ``report_store.refresh_report`` maintains a lasting one.
    """
    from courtside.plans import report_store
    store = new_output_dir(spark, "report_store")
    games, lines = _pages(spark, folder)
    earlier = F.col("fetched_at") < F.lit(f"{since} 00:00:00Z").cast("timestamp")
    before = report_store.refresh_report(spark, games.where(earlier), lines.where(earlier), store)
    after = report_store.refresh_report(spark, games.where(~earlier), lines.where(~earlier), store)
    return report_store.report_changes(before, after)


# ---- stored tables -------------------------------------------------------------------------

def table_dir(spark: SparkSession, name: str, folder: str) -> str:
    """Where the stored table ``name`` built from the landing tables in ``folder`` lives.

    The folder's identity is part of the path, so tables built from different landing areas
    never merge into each other, while re-running on the same landing area merges into the
    same table.
    """
    import hashlib
    import os

    from courtside.session import shared_dir
    fs, path, _ = merge.filesystem(spark, folder)
    tag = hashlib.sha1(fs.makeQualified(path).toString().encode()).hexdigest()[:16]
    return os.path.join(shared_dir(spark), "courtside", "tables", name, tag)


# ---- current games -------------------------------------------------------------------------

def current_games_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the current version of every landed game into the stored games table."""
    games = plans_games.current_games_table(read_table(spark, folder, "game_pages"))
    return merge.merge_by_key(spark, games, table_dir(spark, "current_games", folder),
                              "game_id", order=("fetched_at",), unique=True)


def games_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Current games and completed (final) games on each calendar date."""
    return plans_games.games_per_day(read_table(spark, folder, "game_pages"))


def season_date_span(spark: SparkSession, folder: str) -> DataFrame:
    """First and last game date of each season label, and games dated outside its window."""
    return plans_games.season_date_span(read_table(spark, folder, "game_pages"))


def margin_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Final games per season and winning-margin bucket."""
    return plans_games.margin_distribution(read_table(spark, folder, "game_pages"))


def overtime_and_home_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Share of final games won at home and share that went to overtime, per season and phase."""
    return plans_games.overtime_and_home_rates(read_table(spark, folder, "game_pages"))


def team_sides(spark: SparkSession, folder: str) -> DataFrame:
    """Every current game as a home row and a visitor row, with opponent and result."""
    return plans_games.team_sides(read_table(spark, folder, "game_pages"))


def team_season_records(spark: SparkSession, folder: str) -> DataFrame:
    """Won-lost records and points for and against of every team in every season."""
    return plans_games.team_season_records(read_table(spark, folder, "game_pages"))


def head_to_head(spark: SparkSession, folder: str) -> DataFrame:
    """Season series of every pair of teams that met in a final game."""
    return plans_games.head_to_head(read_table(spark, folder, "game_pages"))


def season_games(spark: SparkSession, folder: str) -> DataFrame:
    """Current games whose season label is ``season``, whatever their calendar date."""
    return plans_games.season_games(read_table(spark, folder, "game_pages"))


def team_games(spark: SparkSession, folder: str) -> DataFrame:
    """Current games of one season in which a listed team plays on either side."""
    return plans_games.team_games(read_table(spark, folder, "game_pages"))


def game_status_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """When each game was first seen, when it was first seen final, and how often."""
    return plans_games.game_status_timeline(read_table(spark, folder, "game_pages"))


def game_state_history(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain the stored history of game states (one row per game and run)."""
    history = plans_games.game_state_history(read_table(spark, folder, "game_pages"))
    return merge.merge_groups(spark, history, table_dir(spark, "game_state_history", folder), "game_id")


def team_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the latest attributes of every team into the stored team table."""
    teams = plans_games.team_dimension(read_table(spark, folder, "game_pages"), landing=LANDING_ORDER)
    return merge.merge_by_key(spark, teams, table_dir(spark, "teams_by_landing", folder), "team_id",
                              order=LANDING_ORDER, unique=True).drop(*LANDING_ORDER)


def team_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Team full names carried by two or more team ids."""
    return plans_games.team_name_collisions(read_table(spark, folder, "game_pages"))


def shared_feed_games(spark: SparkSession, folder: str) -> DataFrame:
    """Games listed in two or more team feeds."""
    return plans_games.shared_feed_games(read_table(spark, folder, "game_pages"))


def flat_games(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed game record occurrence as a seven-column row, repeats kept."""
    return flatten.flatten_games(read_table(spark, folder, "game_pages"))


# ---- box-score lines -----------------------------------------------------------------------

def current_stat_lines_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the current version of every landed line into the stored stat-lines table."""
    lines = plans_lines.current_stat_lines_table(read_table(spark, folder, "stat_pages"))
    return merge.merge_by_key(spark, lines, table_dir(spark, "current_stat_lines", folder),
                              "stat_id", order=("fetched_at",), unique=True)


def player_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the latest attributes of every player into the stored player table."""
    players = plans_lines.player_dimension(read_table(spark, folder, "stat_pages"), landing=LANDING_ORDER)
    return merge.merge_by_key(spark, players, table_dir(spark, "players_by_landing", folder), "player_id",
                              order=LANDING_ORDER, unique=True).drop(*LANDING_ORDER)


def stat_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose values changed between fetches, with the fields that changed."""
    return plans_lines.stat_corrections(read_table(spark, folder, "stat_pages"))


def double_doubles(spark: SparkSession, folder: str) -> DataFrame:
    """Double-doubles and triple-doubles per player and season."""
    return plans_lines.double_doubles(read_table(spark, folder, "stat_pages"))


def player_team_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Players who played for two or more teams in a season, teams in order of first line."""
    return plans_lines.player_team_moves(read_table(spark, folder, "stat_pages"))


def top_scoring_performances(spark: SparkSession, folder: str) -> DataFrame:
    """The ``top`` highest single-game point totals of each season (ties by stat id)."""
    return plans_lines.top_scoring_performances(read_table(spark, folder, "stat_pages"))


def player_season_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Games, points, rebounds, assists, steals and blocks per player and season."""
    return plans_lines.player_season_totals(read_table(spark, folder, "stat_pages"))


def player_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds played, games played and unparsable minutes texts per player and season."""
    return plans_lines.player_minutes(read_table(spark, folder, "stat_pages"))


def shooting_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    """Shooting percentages per player and season from made and attempted totals."""
    return plans_lines.shooting_efficiency(read_table(spark, folder, "stat_pages"))


def rolling_scoring_form(spark: SparkSession, folder: str) -> DataFrame:
    """Each player's mean points over the current and previous four games, at every line."""
    return plans_lines.rolling_scoring_form(read_table(spark, folder, "stat_pages"))


def scoring_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Longest run of 20-point games per player and season, and runs of three or more."""
    return plans_lines.scoring_streaks(read_table(spark, folder, "stat_pages"))


def player_team_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Per team: lines whose player's current team differs, and lines with none."""
    return plans_lines.player_team_mismatch(read_table(spark, folder, "stat_pages"))


def team_box_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Each team's box score in each game, summed from its players' current lines."""
    return plans_lines.team_box_totals(read_table(spark, folder, "stat_pages"))


def distinct_players_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct players and exact distinct lines per season."""
    return plans_lines.distinct_players_approx(read_table(spark, folder, "stat_pages"))


def landing_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile landing delay of current lines per season."""
    return plans_lines.landing_lag_quantiles(read_table(spark, folder, "stat_pages"))


def flat_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed box-score line occurrence: game, team, player, name and points."""
    return flatten.flatten_stats(read_table(spark, folder, "stat_pages"))


def box_score_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Check every final game's points against its scores; inconsistent games go to a
    review table."""
    checked = plans_lines.box_score_consistency(*_pages(spark, folder))
    stored = merge.replace_table(spark, checked, table_dir(spark, "box_score_consistency", folder))
    stored.where(~stored.consistent).write.parquet(new_output_dir(spark, "box_score_review"))
    return stored


def player_game_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every current line with its game's date, side, opponent and the team's result."""
    return plans_lines.player_game_log(*_pages(spark, folder))


def points_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    """Points per player, team and season with subtotals and the grand total."""
    from courtside.plans import subtotals
    return subtotals.points_subtotals(read_table(spark, folder, "stat_pages"))


def unbeaten_performances(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that no other of the season beats in points, rebounds and assists at once."""
    from courtside.plans import performances
    return performances.unbeaten_performances(read_table(spark, folder, "stat_pages"))


def box_score_game_state(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed line with the state its game was known to be in at that time."""
    from courtside.plans import game_state
    return game_state.box_score_game_state(*_pages(spark, folder))


def player_margin_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Players' effect on the scoring margin, per season."""
    from courtside.plans import player_ratings
    return player_ratings.player_margin_ratings(*_pages(spark, folder))


# ---- landing tables ------------------------------------------------------------------------

def _page_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, folder, name) for name in ("game_pages", "stat_pages")}


def page_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Validate every landed page row: each table is written as ``quarantined=false`` (the clean
    table, as landed) and ``quarantined=true`` (with the reason).  The summary is read from what
    was written.

    The two parts are written one after the other: writing them together would sort whole pages.
    """
    out = new_output_dir(spark, "page_validation")
    parts = []
    for name, df in _page_tables(spark, folder).items():
        tagged = plans_landing.tag_pages(df)
        for quarantined in ("false", "true"):
            tagged.where(f"quarantined = {quarantined}").drop("quarantined") \
                .write.parquet(f"{out}/{name}/quarantined={quarantined}")
        written = spark.read.parquet(f"{out}/{name}")
        parts.append(plans_landing.validation_summary(written, name))
    return parts[0].unionByName(parts[1])


def feed_page_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Advertised page and record totals of every landed feed next to what landed."""
    return plans_landing.feed_page_counts(_page_tables(spark, folder))


def page_request_plan(spark: SparkSession, folder: str) -> DataFrame:
    """One request per page 1..total_pages of every discovered feed of every crawl."""
    return plans_landing.page_request_plan(_page_tables(spark, folder))


def missing_pages_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Pages each crawl still owes, for a restart that fetches only those."""
    return plans_landing.missing_pages_restart(_page_tables(spark, folder))


def landing_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Report repeated landings and rewrite each page table with one row per landing."""
    tables = _page_tables(spark, folder)
    out = new_output_dir(spark, "deduplicated_landings")
    for name, df in tables.items():
        plans_landing.dedupe_landings(df).write.parquet(f"{out}/{name}")
    return plans_landing.landing_duplicates(tables)


def crawl_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per table and landing run: rows, landings, valid pages, error rows and time span."""
    return plans_landing.crawl_summary(_page_tables(spark, folder))


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Every column and nested field of both page tables with type, values and nulls."""
    return plans_landing.column_profile(_page_tables(spark, folder))


def page_json_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the latest landing of every page as one JSON document per line."""
    bodies = plans_landing.page_bodies(_page_tables(spark, folder))
    stored = merge.replace_table(spark, bodies, table_dir(spark, "page_bodies", folder), compression="zstd")
    files.json_lines_sink(stored, "body", new_output_dir(spark, "page_json_export"))
    return stored


def feed_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct feed split into its season, team and game keys."""
    return plans_landing.feed_keys(_page_tables(spark, folder))


# ---- request log ---------------------------------------------------------------------------

def fetch_error_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per endpoint and UTC hour: requests, successes, HTTP errors, timeouts, error share."""
    return plans_requests.fetch_error_rates(read_table(spark, folder, "fetch_log"))


def retry_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome of every requested page after retries."""
    return plans_requests.retry_outcomes(read_table(spark, folder, "fetch_log"))


def request_latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile latency of successful requests."""
    return plans_requests.request_latency_percentiles(read_table(spark, folder, "fetch_log"))


def overlapping_crawls(spark: SparkSession, folder: str) -> DataFrame:
    """Crawls of one endpoint that ran at the same time, and the pages both asked for."""
    from courtside.plans import crawls
    return crawls.overlapping_crawls(read_table(spark, folder, "fetch_log"))


def latency_history(spark: SparkSession, folder: str) -> DataFrame:
    """Response-time percentiles of every span of years, from stored daily summaries.

    As a nightly run would, the last day is added by reading its requests alone.
    """
    import datetime as dt

    from courtside.plans import latency
    log, store = read_table(spark, folder, "fetch_log"), new_output_dir(spark, "latency_days")
    last = log.agg(F.max(latency.utc_day("requested_at"))).first()[0]
    latency.store_days(spark, log, store, last=last and last - dt.timedelta(days=1))
    latency.store_days(spark, log, store, first=last, last=last)
    return latency.period_percentiles(spark, store)


# ---- id lists and watchlists ---------------------------------------------------------------

def parse_id_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the id lists; rejected lines go to a reject table with list name and line."""
    lists = read_table(spark, folder, "id_lists")
    parsed = merge.replace_table(spark, plans_lists.parse_id_lists(lists),
                                 table_dir(spark, "parsed_id_lists", folder))
    rejected = parsed.where(parsed.status != "ok").join(lists, ["list_name", "line_no"]) \
        .select("list_name", "line_no", "line", "status")
    rejected.write.parquet(new_output_dir(spark, "id_list_rejects"))
    return parsed


def id_list_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """For every listed id: requests, whether a game landed, and its landed lines."""
    return plans_lists.id_list_coverage(read_table(spark, folder, "id_lists"), *_pages(spark, folder))


def stats_for_id_list(spark: SparkSession, folder: str) -> DataFrame:
    """Current lines of the games named in the id lists."""
    return plans_lists.stats_for_id_list(read_table(spark, folder, "id_lists"),
                                         read_table(spark, folder, "stat_pages"))


def game_id_list(spark: SparkSession, folder: str) -> DataFrame:
    """List the selected team feeds' game ids and append them to a key-list folder."""
    ids = plans_lists.game_id_list(read_table(spark, folder, "game_pages"))
    stored = merge.replace_table(spark, ids, table_dir(spark, "game_id_list", folder))
    files.key_list_sink(stored, "game_id", table_dir(spark, "game_id_key_list", folder))
    return stored


def team_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve watchlist team names and overwrite the label folder with one label per line."""
    resolved = plans_lists.team_directory(read_table(spark, folder, "watchlists"),
                                          read_table(spark, folder, "game_pages"))
    stored = merge.replace_table(spark, resolved, table_dir(spark, "team_directory", folder))
    files.label_sink(stored, "label", table_dir(spark, "team_labels", folder))
    return stored


def watchlist_name_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Watchlist names matching no team exactly, with a case or spacing suggestion."""
    return plans_lists.watchlist_name_quality(read_table(spark, folder, "watchlists"),
                                              read_table(spark, folder, "game_pages"))


def watchlist_season_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each watchlist's teams' final games of its season, with players' points."""
    return plans_lists.watchlist_season_report(read_table(spark, folder, "watchlists"),
                                               *_pages(spark, folder))


# ---- streams -------------------------------------------------------------------------------

def streaming_stat_line_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landed box-score pages into the stored current stat-lines table, then
    return the table.  Re-running resumes from the checkpoint and adds nothing twice."""
    from courtside.sources.landed import stream_location, table_path
    from courtside.streaming import stat_lines
    table = table_dir(spark, "streamed_stat_lines", folder)
    source, glob = stream_location(spark, table_path(folder, "stat_pages"))
    query = stat_lines.start_stat_line_upsert(
        spark, source, table, table_dir(spark, "streamed_stat_lines_checkpoint", folder),
        file_glob=glob)
    query.awaitTermination()
    return stat_lines.current_streamed_lines(spark, table)


def streaming_fetch_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the request log into the stored ten-minute window counts, then return them."""
    from courtside.sources.landed import stream_location, table_path
    from courtside.streaming import fetch_monitor
    table = table_dir(spark, "fetch_windows", folder)
    source, glob = stream_location(spark, table_path(folder, "fetch_log"))
    query = fetch_monitor.start_fetch_monitor(
        spark, source, table, table_dir(spark, "fetch_windows_checkpoint", folder), file_glob=glob)
    query.awaitTermination()
    return fetch_monitor.current_window_counts(spark, table)


def fetch_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the request log into the stored table of fetch sessions, then return it."""
    from courtside.sources.landed import stream_table
    from courtside.streaming import sessions
    table = table_dir(spark, "fetch_sessions", folder)
    sessions.start_fetch_sessions(spark, stream_table(spark, folder, "fetch_log"), table,
                                  table_dir(spark, "fetch_sessions_checkpoint", folder)).awaitTermination()
    return sessions.stored_sessions(spark, table)


# ---- ratings and models --------------------------------------------------------------------

def elo_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Team Elo ratings after every current final game, processed in date order."""
    from courtside.plans import ratings
    return ratings.elo_ratings(spark, read_table(spark, folder, "game_pages"))


def home_win_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train the home-win model on earlier seasons and return its latest-season predictions."""
    from courtside.plans import model
    return model.home_win_model(read_table(spark, folder, "game_pages"))


def season_scoring_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """The ten players with the most points in each season."""
    return plans_lines.season_scoring_leaders(read_table(spark, folder, "stat_pages"))


def player_career_highs(spark: SparkSession, folder: str) -> DataFrame:
    """Each player's best single-game points, rebounds and assists, with the games."""
    return plans_lines.player_career_highs(read_table(spark, folder, "stat_pages"))


def team_rest_days(spark: SparkSession, folder: str) -> DataFrame:
    """Home win share of final games by rest advantage, per season."""
    return plans_games.team_rest_days(read_table(spark, folder, "game_pages"))


def elo_game_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Both teams' Elo ratings before every final game, with the home win expectancy."""
    from courtside.plans import ratings
    return ratings.elo_game_ratings(spark, read_table(spark, folder, "game_pages"))


def team_four_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Shooting, turnover, rebounding and free-throw factors per team and season."""
    from courtside.plans import factors
    return factors.team_four_factors(read_table(spark, folder, "stat_pages"))


def team_schedule_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Every team's rating per season, from its margins and the opponents it met."""
    from courtside.plans import schedule
    return schedule.team_schedule_ratings(read_table(spark, folder, "game_pages"))


def box_score_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Final games whose box scores are missing or incomplete, with the request for each."""
    from courtside.plans import backlog
    return backlog.box_score_backlog(*_pages(spark, folder))


def key_list_box_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Append the selected games' ids to a key-list folder and collect the lines of the games
    that the list names, read back from the files."""
    game_pages, stat_pages = _pages(spark, folder)
    path = new_output_dir(spark, "game_keys")
    files.key_list_sink(plans_lists.game_id_list(game_pages), "game_id", path)
    return plans_lists.lines_of_key_list(files.key_list_scan(spark, path), stat_pages)


def report_from_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Land the valid pages as JSON files and run the flagship report from the files alone,
    exported as CSV with a header.  Malformed JSON and pages without data fail the run."""
    from courtside import schemas
    from courtside.operators.records import valid_pages
    pages = []
    for name, table, ddl in zip(("game_pages", "stat_pages"), _pages(spark, folder),
                                (schemas.GAME_PAGES_SCHEMA, schemas.STAT_PAGES_SCHEMA)):
        path = new_output_dir(spark, f"page_files/{name}")
        files.raw_page_sink(valid_pages(table), path)
        pages.append(files.require_data(files.json_page_scan(spark, path, ddl)))
    return _export(spark, reports.box_score_report(*pages), "report_from_page_files", folder, header=True)
