"""The box-score reports: selected games joined to their players' lines.

The flagship report answers: in the games of a few teams in one season, how many points did
each player score, and for which team?  It joins every selected game occurrence to the lines
of its game on the game id alone, so a game listed in two team feeds doubles its rows, as a
report built from per-feed folders of pages does.  The other reports here are its variants: counted once per game,
the earlier camelCase draft, and the documented form joined on game and team with real
steals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators.current import current_games, current_lines
from courtside.operators.shape import add_constant, conform_columns, fill_nulls
from courtside.operators.selection import (
    REPORT_SEASON,
    REPORT_TEAM_IDS,
    filter_season,
    filter_team_either_side,
    game_feed_pages,
    team_feed_games,
)

_GAME_SIDES = (
    "game_id", "home_team_id", "home_team_name", "home_team_score",
    "visitor_team_id", "visitor_team_name", "visitor_team_score",
)
_LINE_COLS = ("game_id", "team_id", "player_name", "pts")

REPORT_COLUMNS = (
    "game_id", "home_team_name", "home_team_score", "visitor_team_name", "visitor_team_score",
    "team_id", "player_name", "points", "team", "nb_steals",
)


def resolve_team_name(home_id="home_team_id", home_name="home_team_name",
                      visitor_name="visitor_team_name", team_id="team_id"):
    """The home side's name when the line's team is the home team, else the visitor's."""
    return F.when(F.col(team_id) == F.col(home_id), F.col(home_name)).otherwise(F.col(visitor_name))


def join_games_stats(games: DataFrame, lines: DataFrame) -> DataFrame:
    """Inner equi-join on the game id alone, the key once and first: unmatched games and
    lines drop, and a game occurring twice doubles its lines."""
    return games.join(lines, "game_id", "inner")


def _report_rows(games: DataFrame, lines: DataFrame) -> DataFrame:
    joined = join_games_stats(games, lines)
    report = conform_columns(joined, {
        "game_id": "game_id", "home_team_name": "home_team_name",
        "home_team_score": "home_team_score", "visitor_team_name": "visitor_team_name",
        "visitor_team_score": "visitor_team_score", "team_id": "team_id",
        "player_name": "player_name", "points": F.col("pts").cast("int"),
        "team": resolve_team_name(),
    })
    # The source carries no steals for this report: a zero column, filled where null.
    return fill_nulls(add_constant(report, "nb_steals", 0, "int"), 0, ["nb_steals"])


def game_feed_lines(stat_pages: DataFrame, fields: Sequence[str] = _LINE_COLS) -> DataFrame:
    """Current lines of the per-game box-score feeds."""
    return current_lines(game_feed_pages(stat_pages), list(fields))


def box_score_report(
    game_pages: DataFrame,
    stat_pages: DataFrame,
    season: int = REPORT_SEASON,
    team_ids: Sequence[int] | None = REPORT_TEAM_IDS,
    dedupe_games: bool = False,
) -> DataFrame:
    """Each selected game occurrence joined on game id to its lines.

    Columns: game id, both sides' names and scores, the line's team id, player name, points,
    the name of the line's team, and ``nb_steals`` fixed at 0.  Unmatched games and lines
    drop.  With ``dedupe_games`` every game counts once.
    """
    games = team_feed_games(game_pages, season, team_ids, list(_GAME_SIDES), per_feed=not dedupe_games)
    lines = game_feed_lines(stat_pages)
    return _report_rows(games.select(*_GAME_SIDES), lines)


def box_score_report_distinct_games(game_pages, stat_pages, season=REPORT_SEASON,
                                    team_ids=REPORT_TEAM_IDS) -> DataFrame:
    """The flagship report with each selected game counted once."""
    return box_score_report(game_pages, stat_pages, season, team_ids, dedupe_games=True)


def draft_report(game_pages, stat_pages, season=REPORT_SEASON, team_ids=REPORT_TEAM_IDS) -> DataFrame:
    """The earlier seven-column report in camelCase names, without scores or steals."""
    games = team_feed_games(game_pages, season, team_ids,
                            ["game_id", "home_team_id", "home_team_name", "visitor_team_name"])
    lines = game_feed_lines(stat_pages)
    return conform_columns(join_games_stats(games, lines), {
        "match_id": "game_id", "homeTeam": "home_team_name", "visitorTeam": "visitor_team_name",
        "team_id": "team_id", "player_name": "player_name", "points": F.col("pts").cast("int"),
        "team": resolve_team_name(),
    })


def selected_games(game_pages: DataFrame, season=REPORT_SEASON, team_ids=REPORT_TEAM_IDS,
                   fields: Sequence[str] = _GAME_SIDES) -> DataFrame:
    """Current games of one season in which a listed team plays; each game once."""
    need = list(dict.fromkeys(list(fields) + ["season", "home_team_id", "visitor_team_id"]))
    games = current_games(game_pages, need)
    picked = filter_team_either_side(filter_season(games, [season]), team_ids)
    return picked.select(*fields)


def game_team_join(game_pages, stat_pages, season=REPORT_SEASON, team_ids=REPORT_TEAM_IDS) -> DataFrame:
    """Selected games joined to current lines on game **and** team, so a line whose team did
    not play in the game drops out.  ``side`` says which side the line's team was."""
    games = selected_games(game_pages, season, team_ids)
    sides = games.select(
        "game_id",
        F.inline(F.array(
            F.struct(F.lit("home").alias("side"), F.col("home_team_id").alias("team_id"),
                     F.col("home_team_name").alias("team_name")),
            F.struct(F.lit("visitor").alias("side"), F.col("visitor_team_id").alias("team_id"),
                     F.col("visitor_team_name").alias("team_name")),
        )),
    )
    lines = current_lines(stat_pages, ["game_id", "team_id", "player_id", "pts"])
    joined = sides.join(lines, ["game_id", "team_id"], "inner")
    return joined.select("game_id", "stat_id", "side", "team_id", "team_name", "player_id",
                         F.col("pts").alias("points"))


def player_total_points(game_pages, stat_pages, season=REPORT_SEASON, team_ids=REPORT_TEAM_IDS) -> DataFrame:
    """Points per player over the selected games, each game counted once.  Grouped by player
    id, since different players share names."""
    games = selected_games(game_pages, season, team_ids, ["game_id"])
    lines = current_lines(stat_pages, ["game_id", "player_id", "player_name", "pts"])
    joined = lines.join(games, "game_id", "left_semi")
    return joined.groupBy("player_id").agg(
        F.min("player_name").alias("player_name"),
        F.count_distinct("game_id").alias("games"),
        F.coalesce(F.sum("pts"), F.lit(0)).cast("bigint").alias("total_points"),
    )


def steals_per_game(game_pages, stat_pages, season=REPORT_SEASON, team_ids=REPORT_TEAM_IDS) -> DataFrame:
    """Steals recorded in each selected game from the lines' own ``stl`` field; a game with
    no lines shows 0."""
    games = selected_games(game_pages, season, team_ids, ["game_id"])
    per_game = (current_lines(stat_pages, ["game_id", "stl"])
                .groupBy("game_id")
                .agg(F.sum("stl").alias("steals"), F.count(F.lit(1)).alias("lines")))
    joined = games.join(per_game, "game_id", "left")
    return joined.select(
        "game_id",
        F.coalesce(F.col("steals"), F.lit(0)).cast("bigint").alias("steals"),
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
    )


def documented_report(game_pages, stat_pages, season=REPORT_SEASON, team_ids=REPORT_TEAM_IDS) -> DataFrame:
    """The report as documented: game columns, player id, total points and real steals, one
    row per game and player, with lines joined on game and team."""
    games = selected_games(game_pages, season, team_ids)
    lines = current_lines(stat_pages, ["game_id", "team_id", "player_id", "pts", "stl"])
    # An equi-join on the game id with a residual test on the team: the game-and-team join
    # for both sides in one pass.
    joined = games.join(lines, "game_id", "inner").where(
        (F.col("team_id") == F.col("home_team_id")) | (F.col("team_id") == F.col("visitor_team_id")))
    grouped = joined.groupBy(*_DOC_GAME_COLS, "player_id").agg(
        F.coalesce(F.sum("pts"), F.lit(0)).cast("bigint").alias("total_pts_scored"),
        F.coalesce(F.sum("stl"), F.lit(0)).cast("bigint").alias("nb_steals"),
    )
    return grouped.select(*_DOC_GAME_COLS, "player_id", "total_pts_scored", "nb_steals")


_DOC_GAME_COLS = (
    "game_id", "home_team_name", "home_team_id", "home_team_score",
    "visitor_team_name", "visitor_team_id", "visitor_team_score",
)
