"""The current version of every game and every box-score line.

Games and lines are landed many times: by several crawls, as repeated rows, and again after
corrections.  The current version of a record is the one from the valid page row with the
greatest ``(fetched_at, crawl_id, feed, page)``.  Callers name the fields they need from the
catalogs below, so each job reads and shuffles only those.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.columns import calendar_date, player_full_name
from courtside.operators.records import LANDING_ORDER, explode_records, latest, valid_pages

# Flat name -> path inside a game record.
GAME_FIELDS = {
    "game_id": "id",
    "date": "date",
    "season": "season",
    "postseason": "postseason",
    "period": "period",
    "status": "status",
    "time": "time",
    "home_team_id": "home_team.id",
    "home_team_name": "home_team.full_name",
    "home_team_score": "home_team_score",
    "visitor_team_id": "visitor_team.id",
    "visitor_team_name": "visitor_team.full_name",
    "visitor_team_score": "visitor_team_score",
}

# Flat name -> path inside a box-score line.
LINE_FIELDS = {
    "stat_id": "id",
    "min": "min",
    "pts": "pts",
    "ast": "ast",
    "stl": "stl",
    "blk": "blk",
    "reb": "reb",
    "oreb": "oreb",
    "dreb": "dreb",
    "turnover": "turnover",
    "pf": "pf",
    "fgm": "fgm",
    "fga": "fga",
    "fg_pct": "fg_pct",
    "fg3m": "fg3m",
    "fg3a": "fg3a",
    "fg3_pct": "fg3_pct",
    "ftm": "ftm",
    "fta": "fta",
    "ft_pct": "ft_pct",
    "game_id": "game.id",
    "game_date_text": "game.date",
    "season": "game.season",
    "game_status": "game.status",
    "game_home_team_id": "game.home_team_id",
    "game_visitor_team_id": "game.visitor_team_id",
    "team_id": "team.id",
    "team_name": "team.full_name",
    "player_id": "player.id",
    "player_team_id": "player.team_id",
    "first_name": "player.first_name",
    "last_name": "player.last_name",
    "position": "player.position",
    "height_feet": "player.height_feet",
    "height_inches": "player.height_inches",
    "weight_pounds": "player.weight_pounds",
}

# Derived columns: name -> (fields it needs, expression builder).
_GAME_DERIVED = {
    "game_date": (("date",), lambda: calendar_date("date")),
}
_LINE_DERIVED = {
    "game_date": (("game_date_text",), lambda: calendar_date("game_date_text")),
    "player_name": (("first_name", "last_name"), lambda: player_full_name("first_name", "last_name")),
}


def _plan_fields(wanted, catalog, derived, key):
    raw: list[str] = [key]
    for name in wanted:
        needs = derived[name][0] if name in derived else (name,)
        for n in needs:
            if n not in catalog:
                raise KeyError(f"unknown field {n!r}")
            if n not in raw:
                raw.append(n)
    return raw


def _finish(df: DataFrame, key: str, wanted, derived, landing: Sequence[str]) -> DataFrame:
    out = [F.col(key)]
    for name in wanted:
        if name == key:
            continue
        out.append(derived[name][1]().alias(name) if name in derived else F.col(name))
    out.extend(F.col(c) for c in landing)
    return df.select(*out)


def game_records(game_pages: DataFrame, fields: Sequence[str], keep=LANDING_ORDER, position=None):
    """Every record occurrence of valid game pages, with the page columns in ``keep``."""
    raw = _plan_fields(fields, GAME_FIELDS, _GAME_DERIVED, "game_id")
    recs = explode_records(valid_pages(game_pages), {n: GAME_FIELDS[n] for n in raw}, keep, position)
    return recs


def line_records(stat_pages: DataFrame, fields: Sequence[str], keep=LANDING_ORDER, position=None):
    """Every line occurrence of valid stat pages, with the page columns in ``keep``."""
    raw = _plan_fields(fields, LINE_FIELDS, _LINE_DERIVED, "stat_id")
    return explode_records(valid_pages(stat_pages), {n: LINE_FIELDS[n] for n in raw}, keep, position)


def current_games(
    game_pages: DataFrame,
    fields: Sequence[str],
    landing: Sequence[str] = (),
) -> DataFrame:
    """One row per game id from its latest landing, with ``fields`` (names of
    ``GAME_FIELDS`` or ``game_date``) and the chosen row's ``landing`` columns."""
    raw = _plan_fields(fields, GAME_FIELDS, _GAME_DERIVED, "game_id")
    recs = explode_records(valid_pages(game_pages), {n: GAME_FIELDS[n] for n in raw}, LANDING_ORDER)
    values = [n for n in raw if n != "game_id"] + [c for c in landing]
    best = latest(recs, "game_id", LANDING_ORDER, values)
    return _finish(best, "game_id", fields, _GAME_DERIVED, landing)


def current_lines(
    stat_pages: DataFrame,
    fields: Sequence[str],
    landing: Sequence[str] = (),
) -> DataFrame:
    """One row per stat id from its latest landing, with ``fields`` (names of
    ``LINE_FIELDS``, ``game_date`` or ``player_name``) and the chosen row's ``landing``
    columns.  A line landed both in its game's feed and in the season feed is one line."""
    raw = _plan_fields(fields, LINE_FIELDS, _LINE_DERIVED, "stat_id")
    recs = explode_records(valid_pages(stat_pages), {n: LINE_FIELDS[n] for n in raw}, LANDING_ORDER)
    values = [n for n in raw if n != "stat_id"] + [c for c in landing]
    best = latest(recs, "stat_id", LANDING_ORDER, values)
    return _finish(best, "stat_id", fields, _LINE_DERIVED, landing)


def final_games(games: DataFrame) -> DataFrame:
    """Current games whose status is exactly 'Final'."""
    return games.where(F.col("status") == "Final")
