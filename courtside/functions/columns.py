"""Scalar column expressions.

Each function returns a ``Column`` built from Spark's built-in functions, so it runs inside
whole-stage code generation over the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Largest value of a signed 64-bit integer, as text; ids are 64-bit.
MAX_BIGINT_TEXT = "9223372036854775807"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def player_full_name(first, last) -> Column:
    """First and last name joined by one space, untrimmed; null when either part is null."""
    return F.concat(_c(first), F.lit(" "), _c(last))


def calendar_date(text) -> Column:
    """The calendar date in the first ten characters of an ISO date text.

    The text is cut rather than parsed as a timestamp, so a midnight-UTC date never shifts to
    the previous day in a session with another time zone.  Malformed text gives null.
    """
    return F.try_to_date(F.substring(_c(text), 1, 10), "yyyy-MM-dd")


def team_label(name, team_id) -> Column:
    """The directory label ``Name (ID: n)``."""
    return F.concat(_c(name), F.lit(" (ID: "), _c(team_id).cast("string"), F.lit(")"))


def minutes_seconds(minutes) -> Column:
    """Seconds played from the minutes text: ``M`` or ``M:SS``; anything else gives 0."""
    m = _c(minutes)
    whole = F.regexp_extract(m, r"^([0-9]+)\z", 1)
    mm = F.regexp_extract(m, r"^([0-9]+):([0-9]{2})\z", 1)
    ss = F.regexp_extract(m, r"^([0-9]+):([0-9]{2})\z", 2)
    return (
        F.when(m.rlike(r"^[0-9]+\z"), F.try_multiply(whole.try_cast("bigint"), F.lit(60)))
        .when(
            m.rlike(r"^[0-9]+:[0-9]{2}\z"),
            F.try_add(F.try_multiply(mm.try_cast("bigint"), F.lit(60)), ss.try_cast("bigint")),
        )
        .otherwise(F.lit(0).cast("bigint"))
    )


def minutes_unparsed(minutes) -> Column:
    """True when the minutes text is not empty and is neither ``M`` nor ``M:SS``."""
    m = _c(minutes)
    return (m != "") & ~m.rlike(r"^[0-9]+\z") & ~m.rlike(r"^[0-9]+:[0-9]{2}\z")


def clean_id_text(line) -> Column:
    """A key-list line without one leading byte-order mark and surrounding white space."""
    no_bom = F.regexp_replace(_c(line), "^\ufeff", "")
    return F.regexp_replace(no_bom, r"^[ \t\r\n]+|[ \t\r\n]+\z", "")


def id_text_status(cleaned) -> Column:
    """'blank', 'ok' (1 to 19 ASCII digits, at most 2^63-1) or 'invalid'."""
    c = _c(cleaned)
    digits = c.rlike(r"^[0-9]{1,19}\z")
    fits = (F.length(c) < 19) | (c <= F.lit(MAX_BIGINT_TEXT))
    return F.when(c == "", "blank").when(digits & fits, "ok").otherwise("invalid")


def feed_value(feed, name: str) -> Column:
    """The value of query parameter ``name`` (such as ``seasons[]``) in a feed's query string,
    as bigint; null when absent or not a number."""
    pattern = r"(?:^|&)" + name.replace("[", r"\[").replace("]", r"\]") + r"=([^&]*)"
    value = F.regexp_extract(_c(feed), pattern, 1)
    return F.when(value != "", value.try_cast("bigint"))


def feed_parts(feed) -> Column:
    """Number of non-empty ``&``-separated parts of a feed's query string."""
    return F.size(F.filter(F.split(_c(feed), "&"), lambda p: p != "")).cast("int")


def team_feed(season: int, team_id: int) -> str:
    """Query string of one team's games in one season."""
    return f"seasons[]={int(season)}&team_ids[]={int(team_id)}"


# Query strings of per-game box-score feeds: seasons[]=S&game_ids[]=G.
GAME_FEED_PATTERN = r"^seasons\[\]=[0-9]+&game_ids\[\]=[0-9]+\z"
# Query strings of per-team game feeds: seasons[]=S&team_ids[]=T.
TEAM_FEED_PATTERN = r"^seasons\[\]=[0-9]+&team_ids\[\]=[0-9]+\z"


def is_game_feed(feed) -> Column:
    return _c(feed).rlike(GAME_FEED_PATTERN)


def is_team_feed(feed) -> Column:
    return _c(feed).rlike(TEAM_FEED_PATTERN)
