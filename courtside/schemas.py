"""Declared schemas of the landing tables.

Pages are always read with these schemas, never inferred: inference depends on the sample
(an all-null field becomes a string, an all-zero fraction a long), and a declared schema
lets Parquet prune nested columns.
"""

from pyspark.sql.types import StructType

TEAM_FIELDS = (
    "id: BIGINT, abbreviation: STRING, city: STRING, conference: STRING, "
    "division: STRING, full_name: STRING, name: STRING"
)

META_DDL = (
    "STRUCT<total_pages: BIGINT, current_page: BIGINT, next_page: BIGINT, "
    "per_page: BIGINT, total_count: BIGINT>"
)

GAME_RECORD_DDL = (
    "STRUCT<id: BIGINT, date: STRING, season: BIGINT, postseason: BOOLEAN, period: BIGINT, "
    "status: STRING, time: STRING, home_team_score: BIGINT, visitor_team_score: BIGINT, "
    f"home_team: STRUCT<{TEAM_FIELDS}>, visitor_team: STRUCT<{TEAM_FIELDS}>>"
)

STAT_LINE_DDL = (
    "STRUCT<id: BIGINT, min: STRING, pts: BIGINT, ast: BIGINT, stl: BIGINT, blk: BIGINT, "
    "reb: BIGINT, oreb: BIGINT, dreb: BIGINT, turnover: BIGINT, pf: BIGINT, "
    "fgm: BIGINT, fga: BIGINT, fg_pct: DOUBLE, fg3m: BIGINT, fg3a: BIGINT, fg3_pct: DOUBLE, "
    "ftm: BIGINT, fta: BIGINT, ft_pct: DOUBLE, "
    "game: STRUCT<id: BIGINT, date: STRING, season: BIGINT, postseason: BOOLEAN, period: BIGINT, "
    "status: STRING, time: STRING, home_team_id: BIGINT, home_team_score: BIGINT, "
    "visitor_team_id: BIGINT, visitor_team_score: BIGINT>, "
    "player: STRUCT<id: BIGINT, first_name: STRING, last_name: STRING, position: STRING, "
    "height_feet: BIGINT, height_inches: BIGINT, weight_pounds: BIGINT, team_id: BIGINT>, "
    f"team: STRUCT<{TEAM_FIELDS}>>"
)

PAGE_KEY_DDL = "crawl_id BIGINT, feed STRING, page BIGINT, fetched_at TIMESTAMP"

GAME_PAGES_DDL = f"{PAGE_KEY_DDL}, data ARRAY<{GAME_RECORD_DDL}>, meta {META_DDL}"
STAT_PAGES_DDL = f"{PAGE_KEY_DDL}, data ARRAY<{STAT_LINE_DDL}>, meta {META_DDL}"

FETCH_LOG_DDL = (
    "request_id BIGINT, crawl_id BIGINT, endpoint STRING, feed STRING, page BIGINT, "
    "attempt INT, requested_at TIMESTAMP, http_status INT, error STRING, "
    "elapsed_ms BIGINT, bytes BIGINT"
)

WATCHLISTS_DDL = "watchlist_id BIGINT, season BIGINT, team_name STRING, added_at TIMESTAMP"

ID_LISTS_DDL = "list_name STRING, line_no BIGINT, line STRING"

# The body of one API response: what the endpoint returns, before it is landed.
GAME_BODY_DDL = f"data ARRAY<{GAME_RECORD_DDL}>, meta {META_DDL}"
STAT_BODY_DDL = f"data ARRAY<{STAT_LINE_DDL}>, meta {META_DDL}"


def struct_type(ddl: str) -> StructType:
    """Parse a column-list DDL string into a StructType (needs an active session)."""
    return StructType.fromDDL(ddl)


# Readers and parsers accept these DDL strings directly.
GAME_PAGES_SCHEMA = GAME_PAGES_DDL
STAT_PAGES_SCHEMA = STAT_PAGES_DDL
FETCH_LOG_SCHEMA = FETCH_LOG_DDL
WATCHLISTS_SCHEMA = WATCHLISTS_DDL
ID_LISTS_SCHEMA = ID_LISTS_DDL
GAME_BODY_SCHEMA = GAME_BODY_DDL
STAT_BODY_SCHEMA = STAT_BODY_DDL
