"""Jobs over the current version of every game: schedules, results, records and histories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.columns import feed_value, is_team_feed
from courtside.operators.current import current_games, final_games, game_records
from courtside.operators.ordered import HOT_KEY_ROWS, global_order, split_hot_keys, with_neighbour
from courtside.session import cut_lineage
from courtside.operators.records import explode_records, valid_pages
from courtside.operators.selection import REPORT_SEASON, REPORT_TEAM_IDS, filter_season

CURRENT_GAME_COLUMNS = (
    "game_id", "game_date", "season", "postseason", "period", "status", "time",
    "home_team_id", "home_team_name", "home_team_score",
    "visitor_team_id", "visitor_team_name", "visitor_team_score",
)


def current_games_table(game_pages: DataFrame) -> DataFrame:
    """One row per game id from its latest landing, with the chosen row's ``fetched_at``.
    A game last seen before it was played keeps its scheduled status and zero scores."""
    return current_games(game_pages, list(CURRENT_GAME_COLUMNS), landing=("fetched_at",))


def games_per_day(game_pages: DataFrame) -> DataFrame:
    """Current games and completed (final) games on each calendar date."""
    games = current_games(game_pages, ["game_date", "status"])
    return games.groupBy("game_date").agg(
        F.count(F.lit(1)).alias("games"),
        F.count(F.when(F.col("status") == "Final", 1)).alias("finals"),
    )


def season_date_span(game_pages: DataFrame) -> DataFrame:
    """Per season label: first and last game date, games, and games dated outside the label's
    window of August 1 of the season year to July 31 of the next."""
    games = current_games(game_pages, ["season", "game_date"])
    start = F.make_date(F.col("season").cast("int"), F.lit(8), F.lit(1))
    end = F.make_date((F.col("season") + 1).cast("int"), F.lit(7), F.lit(31))
    outside = (F.col("game_date") < start) | (F.col("game_date") > end)
    return games.groupBy("season").agg(
        F.min("game_date").alias("first_date"),
        F.max("game_date").alias("last_date"),
        F.count(F.lit(1)).alias("games"),
        F.count(F.when(outside, 1)).alias("outside"),
    )


def margin_bucket(margin) -> F.Column:
    """Fixed winning-margin buckets: '0', '1-5', '6-10', '11-20', '21+'."""
    m = F.col(margin) if isinstance(margin, str) else margin
    return (F.when(m == 0, "0").when(m <= 5, "1-5").when(m <= 10, "6-10")
            .when(m <= 20, "11-20").when(m > 20, "21+"))


def margin_distribution(game_pages: DataFrame) -> DataFrame:
    """Final games per season and winning-margin bucket."""
    games = final_games(current_games(
        game_pages, ["season", "status", "home_team_score", "visitor_team_score"]))
    bucket = margin_bucket(F.abs(F.col("home_team_score") - F.col("visitor_team_score")))
    return (games.select("season", bucket.alias("bucket"))
            .where(F.col("bucket").isNotNull())
            .groupBy("season", "bucket").agg(F.count(F.lit(1)).alias("games")))


def overtime_and_home_rates(game_pages: DataFrame) -> DataFrame:
    """Per season and phase: share of final games won at home and share that went past
    four periods."""
    games = final_games(current_games(
        game_pages, ["season", "postseason", "status", "period", "home_team_score",
                     "visitor_team_score"]))
    agg = games.groupBy("season", "postseason").agg(
        F.count(F.lit(1)).alias("games"),
        F.count(F.when(F.col("home_team_score") > F.col("visitor_team_score"), 1)).alias("home_wins"),
        F.count(F.when(F.col("period") > 4, 1)).alias("overtime"),
    )
    return agg.select(
        "season", "postseason", "games", "home_wins", "overtime",
        (F.col("home_wins") / F.col("games")).cast("double").alias("home_win_share"),
        (F.col("overtime") / F.col("games")).cast("double").alias("overtime_share"),
    )


def _sides(games: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Each game as two team rows, home then visitor: one bag of team-level rows, in a single
    pass over the games (a UNION ALL without a second scan)."""
    def side(name, own, other):
        return F.struct(
            F.lit(name).alias("side"),
            F.col(f"{own}_team_id").alias("team_id"),
            F.col(f"{own}_team_name").alias("team_name"),
            F.col(f"{own}_team_score").alias("points"),
            F.col(f"{other}_team_id").alias("opponent_id"),
            F.col(f"{other}_team_score").alias("opponent_points"),
        )
    return games.select("game_id", *extra, F.inline(F.array(side("home", "home", "visitor"),
                                                             side("visitor", "visitor", "home"))))


def _result(points="points", opponent="opponent_points", status="status"):
    final = F.col(status) == "Final"
    return (F.when(final & (F.col(points) > F.col(opponent)), "W")
            .when(final & (F.col(points) < F.col(opponent)), "L"))


SIDE_FIELDS = ["home_team_id", "home_team_name", "home_team_score",
               "visitor_team_id", "visitor_team_name", "visitor_team_score"]


def team_sides(game_pages: DataFrame) -> DataFrame:
    """Every current game as a home row and a visitor row, with the opponent and the result
    ('W', 'L', or null when tied or not final)."""
    games = current_games(game_pages, SIDE_FIELDS + ["status"])
    sides = _sides(games, ["status"])
    return sides.select("game_id", "side", "team_id", "team_name", "points", "opponent_id",
                        "opponent_points", _result().alias("result"))


def team_season_records(game_pages: DataFrame) -> DataFrame:
    """Won-lost record and points for and against of every team in every season, from final
    games.  The team's name is its full name in its final game of the season with the
    greatest game id."""
    games = final_games(current_games(game_pages, SIDE_FIELDS + ["status", "season"]))
    sides = _sides(games, ["season"])
    win = F.col("points") > F.col("opponent_points")
    return sides.groupBy("team_id", "season").agg(
        F.max_by("team_name", "game_id").alias("team_name"),
        F.count(F.lit(1)).alias("games"),
        F.count(F.when(win, 1)).alias("wins"),
        F.count(F.when(F.col("points") < F.col("opponent_points"), 1)).alias("losses"),
        F.count(F.when(win & (F.col("side") == "home"), 1)).alias("home_wins"),
        F.coalesce(F.sum("points"), F.lit(0)).cast("bigint").alias("points_for"),
        F.coalesce(F.sum("opponent_points"), F.lit(0)).cast("bigint").alias("points_against"),
    ).select("team_id", "season", "team_name", "games", "wins", "losses", "home_wins",
             "points_for", "points_against")


def head_to_head(game_pages: DataFrame) -> DataFrame:
    """Season series of every pair of teams that met in a final game, the smaller id first:
    games played and wins of each; ties count for neither."""
    games = final_games(current_games(
        game_pages, ["season", "status", "home_team_id", "home_team_score",
                     "visitor_team_id", "visitor_team_score"]))
    home_is_a = F.col("home_team_id") <= F.col("visitor_team_id")
    a_score = F.when(home_is_a, F.col("home_team_score")).otherwise(F.col("visitor_team_score"))
    b_score = F.when(home_is_a, F.col("visitor_team_score")).otherwise(F.col("home_team_score"))
    pairs = games.select(
        "season",
        F.least("home_team_id", "visitor_team_id").alias("team_a"),
        F.greatest("home_team_id", "visitor_team_id").alias("team_b"),
        a_score.alias("a_score"), b_score.alias("b_score"),
    )
    return pairs.groupBy("season", "team_a", "team_b").agg(
        F.count(F.lit(1)).alias("games"),
        F.count(F.when(F.col("a_score") > F.col("b_score"), 1)).alias("a_wins"),
        F.count(F.when(F.col("b_score") > F.col("a_score"), 1)).alias("b_wins"),
    )


def season_games(game_pages: DataFrame, season: int = REPORT_SEASON) -> DataFrame:
    """Current games whose season label is ``season``, whatever their calendar date."""
    games = current_games(game_pages, ["season", "game_date", "postseason", "status"])
    return filter_season(games, [season]).select("game_id", "game_date", "postseason", "status")


def team_games(game_pages: DataFrame, season: int = REPORT_SEASON,
               team_ids: Sequence[int] = REPORT_TEAM_IDS) -> DataFrame:
    """Current games of one season in which a listed team plays on either side, each once;
    ``listed_sides`` counts how many of its two sides are listed."""
    ids = [int(t) for t in team_ids]
    games = filter_season(current_games(game_pages, ["season", "home_team_id", "visitor_team_id"]),
                          [season])
    listed = (F.col("home_team_id").isin(ids).cast("int")
              + F.col("visitor_team_id").isin(ids).cast("int"))
    return (games.select("game_id", "home_team_id", "visitor_team_id", listed.alias("listed_sides"))
            .where(F.col("listed_sides") >= 1))


def _observations(game_pages: DataFrame, fields: Sequence[str]) -> DataFrame:
    return game_records(game_pages, fields, keep=("fetched_at",))


def game_status_timeline(game_pages: DataFrame) -> DataFrame:
    """When each game was first seen by any fetch, when it was first seen final, and how
    many times it was observed (repeated rows included)."""
    obs = _observations(game_pages, ["status"])
    return obs.groupBy("game_id").agg(
        F.min("fetched_at").alias("first_seen"),
        F.min(F.when(F.col("status") == "Final", F.col("fetched_at"))).alias("first_final"),
        F.count(F.lit(1)).alias("observations"),
    )


def game_state_history(game_pages: DataFrame, method: str = "auto",
                       hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """The history of each game's (status, home score, visitor score) as seen by successive
    fetches: consecutive observations with equal state merge into one run, valid from its
    first fetch until the next run starts (open-ended for the last run).

    ``method="window"`` uses a lag window per game.  ``method="ordered"`` compares each
    observation with the previous one in one total order of all observations, joined by
    position, so a game fetched very often never fills one task.  ``method="auto"`` (the
    default) sends games with more than ``hot_rows`` distinct observations the ordered way.
    """
    state = ["status", "home_team_score", "visitor_team_score"]
    obs = _observations(game_pages, state).dropDuplicates(["game_id", "fetched_at", *state])
    return _state_history(obs, state, method, hot_rows)


def _state_history(obs: DataFrame, state, method: str, hot_rows: int) -> DataFrame:
    if method == "auto":
        obs = cut_lineage(obs.sparkSession, obs, "game_observations")
        cold, hot = split_hot_keys(obs, ["game_id"], hot_rows)
        if hot is None:
            return _state_history(cold, state, "window", hot_rows)
        return _state_history(cold, state, "window", hot_rows).unionByName(
            _state_history(hot, state, "ordered", hot_rows))
    if method == "window":
        w = Window.partitionBy("game_id").orderBy("fetched_at")
        prev = F.struct(*[F.lag(c).over(w) for c in state])
        now = F.struct(*[F.col(c) for c in state])
        first = F.row_number().over(w) == 1
        runs = obs.withColumn("_starts", first | ~prev.eqNullSafe(now)).where("_starts")
        return runs.select(
            "game_id", *state,
            F.col("fetched_at").alias("valid_from"),
            F.lead("fetched_at").over(w).alias("valid_to"),
        )
    ordered = global_order(obs, ["game_id", "fetched_at", *state])
    nb = with_neighbour(ordered, ["game_id"], state, -1, "prev_")
    same = F.struct(*[F.col("prev_" + c) for c in state]).eqNullSafe(F.struct(*[F.col(c) for c in state]))
    starts = nb.where(~F.col("prev_found") | ~same).select("game_id", *state, "fetched_at")
    runs = global_order(starts, ["game_id", "fetched_at", *state])
    runs = with_neighbour(runs, ["game_id"], ["fetched_at"], 1, "next_")
    return runs.select("game_id", *state, F.col("fetched_at").alias("valid_from"),
                       F.col("next_fetched_at").alias("valid_to"))


def team_dimension(game_pages: DataFrame, landing: Sequence[str] = ()) -> DataFrame:
    """One row per team id seen as a side of a game record, with its latest attributes (the
    side in the latest landing, last position in the page, visitor before home) and the
    number of distinct games it played.  ``landing`` adds those columns of the latest landing."""
    team_cols = ("abbreviation", "city", "conference", "division", "full_name", "name")
    fields = {"game_id": "id"}
    for side in ("home", "visitor"):
        fields[f"{side}_id"] = f"{side}_team.id"
        for c in team_cols:
            fields[f"{side}_{c}"] = f"{side}_team.{c}"
    recs = explode_records(valid_pages(game_pages), fields, position="pos")

    def side(name, rank):
        return F.struct(F.lit(rank).alias("side_rank"), F.col(f"{name}_id").alias("team_id"),
                        *[F.col(f"{name}_{c}").alias(c) for c in team_cols])
    sides = recs.select("game_id", "fetched_at", "crawl_id", "feed", "page", "pos",
                        F.inline(F.array(side("home", 0), side("visitor", 1))))
    order = F.struct("fetched_at", "crawl_id", "feed", "page", "pos", "side_rank")
    attrs = sides.groupBy("team_id").agg(
        F.max_by(F.struct(*team_cols, *landing), order).alias("_a"))
    games = sides.select("team_id", "game_id").distinct().groupBy("team_id").agg(
        F.count("game_id").alias("games"))
    return attrs.join(games, "team_id").select("team_id", *[f"_a.{c}" for c in team_cols], "games", *[f"_a.{c}" for c in landing])


def team_name_collisions(game_pages: DataFrame) -> DataFrame:
    """Full names carried by two or more team ids, with when each (name, id) pair was first
    and last seen."""
    fields = {"home_name": "home_team.full_name", "home_id": "home_team.id",
              "visitor_name": "visitor_team.full_name", "visitor_id": "visitor_team.id"}
    recs = explode_records(game_pages.where(F.col("data").isNotNull()), fields, keep=("fetched_at",))
    sides = recs.select("fetched_at", F.inline(F.array(
        F.struct(F.col("home_name").alias("full_name"), F.col("home_id").alias("team_id")),
        F.struct(F.col("visitor_name").alias("full_name"), F.col("visitor_id").alias("team_id")),
    )))
    pairs = sides.where(F.col("full_name").isNotNull() & F.col("team_id").isNotNull()) \
        .groupBy("full_name", "team_id").agg(
            F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"))
    per_name = pairs.groupBy("full_name").agg(F.count(F.lit(1)).cast("int").alias("ids_for_name")) \
        .where(F.col("ids_for_name") >= 2)
    return pairs.join(per_name, "full_name").select(
        "full_name", "team_id", "ids_for_name", "first_seen", "last_seen")


def shared_feed_games(game_pages: DataFrame) -> DataFrame:
    """Games listed in two or more team feeds, which a per-feed report counts once per
    feed, with the listed team ids in ascending order."""
    pages = valid_pages(game_pages).where(is_team_feed("feed"))
    recs = explode_records(pages, {"game_id": "id"}, keep=("feed",)).distinct()
    per_game = recs.groupBy("game_id").agg(
        F.count(F.lit(1)).cast("int").alias("feeds"),
        F.array_sort(F.collect_list(feed_value("feed", "team_ids[]"))).alias("team_ids"),
    )
    return per_game.where(F.col("feeds") >= 2)


def rest_bucket(diff) -> F.Column:
    """Home rest minus visitor rest in days, capped to -3..3; null when either is unknown."""
    c = F.col(diff) if isinstance(diff, str) else diff
    return F.greatest(F.lit(-3), F.least(F.lit(3), c)).cast("int")


def team_rest_days(game_pages: DataFrame) -> DataFrame:
    """Per season and rest advantage (home team's days since its previous final game minus
    the visitor's, capped to -3..3): final games, home wins and the home win share.  Games
    where a team has no earlier final game are left out.  The previous game of each team comes
    from positions in one total order of team games, not a window per team."""
    games = final_games(current_games(game_pages, SIDE_FIELDS + ["status", "season", "game_date"]))
    sides = games.select("game_id", "game_date", F.explode(F.array(
        F.struct(F.lit("home").alias("side"), F.col("home_team_id").alias("team_id")),
        F.struct(F.lit("visitor").alias("side"), F.col("visitor_team_id").alias("team_id")),
    )).alias("s")).select("game_id", "game_date", "s.side", "s.team_id")
    ordered = global_order(sides, ["team_id", "game_date", "game_id", "side"])
    prev = with_neighbour(ordered, ["team_id"], ["game_date"], -1, "prev_")
    rest = prev.select("game_id", "side", F.datediff("game_date", "prev_game_date").alias("rest"))
    per_game = rest.groupBy("game_id").agg(
        F.max(F.when(F.col("side") == "home", F.col("rest"))).alias("home_rest"),
        F.max(F.when(F.col("side") == "visitor", F.col("rest"))).alias("visitor_rest"))
    joined = games.join(per_game, "game_id").where(
        F.col("home_rest").isNotNull() & F.col("visitor_rest").isNotNull())
    agg = joined.groupBy("season", rest_bucket(F.col("home_rest") - F.col("visitor_rest")).alias("rest_advantage")).agg(
        F.count(F.lit(1)).alias("games"),
        F.count(F.when(F.col("home_team_score") > F.col("visitor_team_score"), 1)).alias("home_wins"))
    return agg.withColumn("home_win_share", (F.col("home_wins") / F.col("games")).cast("double"))
