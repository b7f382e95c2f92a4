"""Jobs over box-score lines: player and team statistics, corrections and checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.columns import minutes_seconds, minutes_unparsed
from courtside.operators.current import current_games, current_lines, final_games, line_records
from courtside.operators.ordered import HOT_KEY_ROWS, global_order, same_group, split_hot_keys, with_neighbour
from courtside.session import cut_lineage

CURRENT_LINE_COLUMNS = (
    "stat_id", "game_id", "season", "team_id", "player_id", "player_team_id", "first_name",
    "last_name", "min", "pts", "ast", "stl", "reb", "blk", "turnover",
)


def _sum0(c: str) -> F.Column:
    """Sum ignoring nulls, 0 when every value is null."""
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)


def current_stat_lines_table(stat_pages: DataFrame) -> DataFrame:
    """One row per stat id from its latest landing, with the chosen row's ``fetched_at``."""
    return current_lines(stat_pages, list(CURRENT_LINE_COLUMNS), landing=("fetched_at",))


def player_dimension(stat_pages: DataFrame, landing: Sequence[str] = ()) -> DataFrame:
    """One row per player id with the attributes of its latest line (latest landing, then
    greatest stat id), height in inches, and the number of distinct lines.  ``landing`` adds
    those columns of the latest landing."""
    attrs = ["first_name", "last_name", "position", "height_feet", "height_inches",
             "weight_pounds", "player_team_id"]
    recs = line_records(stat_pages, ["player_id", *attrs])
    order = F.struct("fetched_at", "crawl_id", "feed", "page", "stat_id")
    per_player = recs.groupBy("player_id").agg(
        F.max_by(F.struct(*attrs, *landing), order).alias("_a"),
        F.count_distinct("stat_id").alias("lines"),
    )
    return per_player.select(
        "player_id", "_a.first_name", "_a.last_name", "_a.position",
        (F.col("_a.height_feet") * 12 + F.col("_a.height_inches")).alias("height_inches"),
        "_a.weight_pounds",
        F.col("_a.player_team_id").alias("team_id"),
        "lines",
        *[F.col(f"_a.{c}") for c in landing],
    )


CORRECTED_FIELDS = ("pts", "ast", "reb", "dreb", "stl", "blk", "turnover", "min")


def stat_corrections(stat_pages: DataFrame) -> DataFrame:
    """Lines whose values changed between fetches: one row per stat id with two or more
    distinct versions of (pts, ast, reb, dreb, stl, blk, turnover, min), nulls equal, and
    the names of the fields that differ."""
    occ = line_records(stat_pages, list(CORRECTED_FIELDS), keep=("fetched_at",))
    # First collapse occurrences to distinct versions (grouping treats nulls as equal), then
    # compare versions per line: a field differs between two versions exactly when its
    # min and max differ, or some versions have it null and others not.
    versions = occ.groupBy("stat_id", *CORRECTED_FIELDS).agg(
        F.min("fetched_at").alias("first_fetched"), F.max("fetched_at").alias("last_fetched"))
    aggs = [F.count(F.lit(1)).cast("int").alias("versions"),
            F.min("first_fetched").alias("first_fetched"),
            F.max("last_fetched").alias("last_fetched")]
    for f in CORRECTED_FIELDS:
        aggs.append(((F.min(f) != F.max(f))
                     | ((F.count(f) > 0) & (F.count(f) < F.count(F.lit(1))))).alias(f"_d_{f}"))
    per_line = versions.groupBy("stat_id").agg(*aggs).where(F.col("versions") >= 2)
    changed = F.filter(F.array(*[F.when(F.col(f"_d_{f}"), F.lit(f)) for f in CORRECTED_FIELDS]),
                       lambda x: x.isNotNull())
    return per_line.select("stat_id", "versions", "first_fetched", "last_fetched",
                           changed.alias("changed"))


def double_doubles(stat_pages: DataFrame) -> DataFrame:
    """Double-doubles and triple-doubles per player and season: lines with at least two (or
    three) of points, rebounds, assists, steals and blocks at 10 or more."""
    lines = current_lines(stat_pages, ["player_id", "season", "pts", "reb", "ast", "stl", "blk"])
    tens = sum((F.coalesce(F.col(c) >= 10, F.lit(False))).cast("int")
               for c in ("pts", "reb", "ast", "stl", "blk"))
    return lines.select("player_id", "season", tens.alias("tens")).groupBy("player_id", "season").agg(
        F.count(F.when(F.col("tens") >= 2, 1)).alias("double_doubles"),
        F.count(F.when(F.col("tens") >= 3, 1)).alias("triple_doubles"),
    )


def player_team_moves(stat_pages: DataFrame) -> DataFrame:
    """Players who played for two or more teams in a season, with the teams in order of
    their first line (game date, then game id, then team id)."""
    lines = current_lines(stat_pages, ["player_id", "season", "team_id", "game_date", "game_id"])
    firsts = (lines.where(F.col("team_id").isNotNull())
              .groupBy("player_id", "season", "team_id")
              .agg(F.min(F.struct("game_date", "game_id")).alias("_first")))
    per_player = firsts.groupBy("player_id", "season").agg(
        F.sort_array(F.collect_list(F.struct(
            F.col("_first.game_date"), F.col("_first.game_id"), F.col("team_id")))).alias("_t"))
    return (per_player.select("player_id", "season", F.size("_t").cast("int").alias("teams"),
                              F.transform("_t", lambda t: t["team_id"]).alias("team_ids"))
            .where(F.col("teams") >= 2))


def top_scoring_performances(stat_pages: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` highest single-game point totals of each season (ties by stat id).

    The rank filter lets Spark keep only each partition's top rows before the shuffle, so a
    season's whole set of lines never gathers in one task.
    """
    lines = current_lines(stat_pages, ["season", "game_id", "player_id", "pts"]) \
        .where(F.col("pts").isNotNull())
    w = Window.partitionBy("season").orderBy(F.col("pts").desc(), F.col("stat_id").asc())
    ranked = lines.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("season", F.col("rank").cast("int"), "stat_id", "game_id", "player_id", "pts")


def player_season_totals(stat_pages: DataFrame) -> DataFrame:
    """Games, points, rebounds, assists, steals and blocks per player and season."""
    lines = current_lines(stat_pages, ["player_id", "season", "game_id", "pts", "reb", "ast",
                                       "stl", "blk"])
    return lines.groupBy("player_id", "season").agg(
        F.count_distinct("game_id").alias("games"),
        *[_sum0(c) for c in ("pts", "reb", "ast", "stl", "blk")])


def player_minutes(stat_pages: DataFrame) -> DataFrame:
    """Seconds played (from the minutes text), games played and unparsable minutes texts
    per player and season."""
    lines = current_lines(stat_pages, ["player_id", "season", "min"])
    secs = lines.select("player_id", "season", minutes_seconds("min").alias("s"),
                        minutes_unparsed("min").alias("bad"))
    return secs.groupBy("player_id", "season").agg(
        F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("seconds"),
        F.count(F.when(F.col("s") > 0, 1)).alias("played"),
        F.count(F.when(F.col("bad"), 1)).alias("unparsed"),
    )


def shooting_efficiency(stat_pages: DataFrame) -> DataFrame:
    """Field-goal, three-point and free-throw percentages per player and season, recomputed
    from made and attempted totals (never from the stored per-line percentages)."""
    made = ("fgm", "fga", "fg3m", "fg3a", "ftm", "fta")
    lines = current_lines(stat_pages, ["player_id", "season", *made])
    sums = lines.groupBy("player_id", "season").agg(*[F.sum(c).alias(c) for c in made])

    def pct(m, a):
        return F.when(F.col(a) != 0, F.col(m) / F.col(a)).cast("double")
    return sums.select("player_id", "season", "fgm", "fga",
                       pct("fgm", "fga").alias("fg_pct"),
                       pct("fg3m", "fg3a").alias("fg3_pct"),
                       pct("ftm", "fta").alias("ft_pct"))


def _career_order(*partition):
    return Window.partitionBy(*partition).orderBy("game_date", "game_id", "stat_id")


def rolling_scoring_form(stat_pages: DataFrame, games: int = 5, method: str = "auto",
                         hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """At every line, the player's mean points over this and the previous ``games - 1``
    lines in date order, across seasons.

    ``method="window"`` is a window partitioned by player.  ``method="ordered"`` numbers all
    lines in one total order and gathers each window by an equi-join on positions, so a
    player with a huge share of the lines is spread over many tasks.  ``method="auto"`` (the
    default) sends players with more than ``hot_rows`` lines the ordered way and the rest
    through the window.
    """
    lines = current_lines(stat_pages, ["player_id", "game_id", "game_date", "pts"])
    return _rolling(lines, games, method, hot_rows)


def _rolling(lines: DataFrame, games: int, method: str, hot_rows: int) -> DataFrame:
    avg_name = f"avg_pts_{games}"
    if method == "auto":
        lines = cut_lineage(lines.sparkSession, lines, "current_lines")
        cold, hot = split_hot_keys(lines, ["player_id"], hot_rows)
        if hot is None:
            return _rolling(cold, games, "window", hot_rows)
        return _rolling(cold, games, "window", hot_rows).unionByName(
            _rolling(hot, games, "ordered", hot_rows))
    if method == "window":
        w = _career_order("player_id").rowsBetween(-(games - 1), 0)
        return lines.select(
            "stat_id", "player_id", "game_id",
            F.avg("pts").over(w).cast("double").alias(avg_name),
            F.count(F.lit(1)).over(w).cast("int").alias("games_in_window"),
        )
    ordered = global_order(lines, ["player_id", "game_date", "game_id", "stat_id"])
    # Each line belongs to its own window and to the windows of the next games-1 lines.
    members = ordered.select(
        F.explode(F.sequence(F.col("_g"), F.col("_g") + (games - 1))).alias("_t"),
        F.col("player_id").alias("_p"), F.col("pts").alias("_pts"))
    joined = ordered.join(members, (ordered["_g"] == members["_t"])
                          & ordered["player_id"].eqNullSafe(members["_p"]))
    return joined.groupBy("stat_id", "player_id", "game_id").agg(
        F.avg("_pts").cast("double").alias(avg_name),
        F.count(F.lit(1)).cast("int").alias("games_in_window"),
    )


def scoring_streaks(stat_pages: DataFrame, points: int = 20, long_run: int = 3,
                    method: str = "auto", hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Per player and season, the longest run of consecutive games with at least ``points``
    points (a null ends a run), and how many runs reached ``long_run`` games.

    ``method="window"`` is a running count in a window per player and season.
    ``method="ordered"`` finds where runs start and end from each line's neighbours in one
    total order and pairs each start with the end that follows it, so no player's lines
    gather in one task.  ``method="auto"`` (the default) sends (player, season) groups with
    more than ``hot_rows`` lines the ordered way and the rest through the window.
    """
    lines = current_lines(stat_pages, ["player_id", "season", "game_id", "game_date", "pts"])
    return _streaks(lines, points, long_run, method, hot_rows)


def _streaks(lines: DataFrame, points: int, long_run: int, method: str, hot_rows: int) -> DataFrame:
    hot = F.coalesce(F.col("pts") >= points, F.lit(False))
    if method == "auto":
        lines = cut_lineage(lines.sparkSession, lines, "current_lines")
        cold, heavy = split_hot_keys(lines, ["player_id", "season"], hot_rows)
        if heavy is None:
            return _streaks(cold, points, long_run, "window", hot_rows)
        return _streaks(cold, points, long_run, "window", hot_rows).unionByName(
            _streaks(heavy, points, long_run, "ordered", hot_rows))
    if method == "window":
        w = _career_order("player_id", "season").rowsBetween(Window.unboundedPreceding, 0)
        # Every cold line starts a new run id; the hot lines after it share that id.
        tagged = lines.select("player_id", "season", hot.alias("hot"),
                              F.sum((~hot).cast("int")).over(w).alias("run"))
        runs = tagged.groupBy("player_id", "season", "run").agg(
            F.count(F.when(F.col("hot"), 1)).alias("len"))
        return runs.groupBy("player_id", "season").agg(
            F.max("len").cast("int").alias("longest_streak"),
            F.count(F.when(F.col("len") >= long_run, 1)).cast("int").alias("streaks"),
        )
    group = ["player_id", "season"]
    ordered = global_order(lines.select(*group, "game_date", "game_id", "stat_id", hot.alias("hot")),
                           [*group, "game_date", "game_id", "stat_id"])
    nb = with_neighbour(ordered, group, ["hot"], -1, "prev_")
    nb = with_neighbour(nb, group, ["hot"], 1, "next_")
    starts = nb.where(F.col("hot") & ~(F.col("prev_found") & F.coalesce(F.col("prev_hot"), F.lit(False))))
    ends = nb.where(F.col("hot") & ~(F.col("next_found") & F.coalesce(F.col("next_hot"), F.lit(False))))
    # Runs never overlap, so in the order of (position, start before end) every start is
    # followed directly by the end of its run.
    events = starts.select(*group, "_g", F.lit(0).alias("kind")).unionByName(
        ends.select(*group, "_g", F.lit(1).alias("kind")))
    events = global_order(events.withColumnRenamed("_g", "at"), ["at", "kind"], position="_e")
    paired = with_neighbour(events, [], ["at"], 1, "end_", position="_e").where(F.col("kind") == 0)
    runs = paired.select(*group, (F.col("end_at") - F.col("at") + 1).alias("len"))
    per_group = runs.groupBy(*group).agg(
        F.max("len").alias("longest_streak"),
        F.count(F.when(F.col("len") >= long_run, 1)).alias("streaks"))
    every, found = lines.select(*group).distinct().alias("every"), per_group.alias("found")
    same = same_group([F.col(f"every.{c}") for c in group], [F.col(f"found.{c}") for c in group])
    return every.join(found, same, "left").select(
        *[F.col(f"every.{c}") for c in group],
        F.coalesce(F.col("longest_streak"), F.lit(0)).cast("int").alias("longest_streak"),
        F.coalesce(F.col("streaks"), F.lit(0)).cast("int").alias("streaks"))


def player_team_mismatch(stat_pages: DataFrame) -> DataFrame:
    """Per line team: lines, lines whose player's current team differs, and lines with no
    player team."""
    lines = current_lines(stat_pages, ["team_id", "player_team_id"])
    return lines.groupBy("team_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("player_team_id").isNotNull()
                       & (F.col("player_team_id") != F.col("team_id")), 1)).alias("mismatched"),
        F.count(F.when(F.col("player_team_id").isNull(), 1)).alias("unknown"),
    )


BOX_TOTALS = ("pts", "reb", "ast", "stl", "blk", "turnover", "fgm", "fga", "fg3m", "ftm")


def team_box_totals(stat_pages: DataFrame) -> DataFrame:
    """Each team's box score in each game, summed from its players' current lines."""
    lines = current_lines(stat_pages, ["game_id", "team_id", *BOX_TOTALS])
    return lines.groupBy("game_id", "team_id").agg(
        F.count(F.lit(1)).alias("players"), *[_sum0(c) for c in BOX_TOTALS])


def distinct_players_approx(stat_pages: DataFrame, lg_k: int = 16) -> DataFrame:
    """Approximate distinct players and exact distinct lines per season, over every landed
    line occurrence.

    Players are counted with an HLL sketch of 2^lg_k buckets (relative standard error about
    1.04 / 2^(lg_k/2), 0.4% at the default, and exact while counts are small).  The sketch is
    a single object per season in the aggregation buffer, and sketches merge, so partial
    aggregation keeps one per season and map task.  The exact line count is a separate
    aggregation joined on the season: combined in one aggregation, the distinct count would
    make Spark keep a sketch per (season, line) group.
    """
    occ = line_records(stat_pages, ["season", "player_id"], keep=())
    players = occ.groupBy("season").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("player_id", lg_k)).alias("players"))
    lines = occ.select("season", "stat_id").distinct().groupBy(F.col("season").alias("_season")).agg(
        F.count("stat_id").alias("lines"))
    return players.join(lines, F.col("season").eqNullSafe(F.col("_season"))).select("season", "players", "lines")


def landing_lag_quantiles(stat_pages: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile, per season, of the hours from a game's date
    (midnight UTC) to the landing of its current lines."""
    lines = current_lines(stat_pages, ["season", "game_date"], landing=("fetched_at",))
    lag = ((F.unix_micros("fetched_at") - F.unix_date("game_date").cast("bigint") * 86_400_000_000)
           / F.lit(3_600_000_000.0))
    q = F.percentile_approx(lag, [0.5, 0.9], accuracy)
    per = lines.groupBy("season").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return per.select("season", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def box_score_consistency(game_pages: DataFrame, stat_pages: DataFrame) -> DataFrame:
    """For every final game with lines: do the players' points add up to each side's score?

    Lines are first summed per game and team, so the join to games sees a few rows per game
    rather than every line.
    """
    games = final_games(current_games(
        game_pages, ["status", "home_team_id", "home_team_score", "visitor_team_id",
                     "visitor_team_score"]))
    per_team = current_lines(stat_pages, ["game_id", "team_id", "pts"]).groupBy("game_id", "team_id").agg(
        F.sum("pts").alias("pts"), F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("pts").isNull(), 1)).alias("null_pts"))
    j = games.join(per_team, "game_id")
    is_home = F.col("team_id") == F.col("home_team_id")
    is_visitor = F.col("team_id") == F.col("visitor_team_id")
    neither = ~F.coalesce(is_home | is_visitor, F.lit(False))
    agg = j.groupBy("game_id", "home_team_score", "visitor_team_score").agg(
        F.coalesce(F.sum(F.when(is_home, F.col("pts"))), F.lit(0)).cast("bigint").alias("home_sum"),
        F.coalesce(F.sum(F.when(is_visitor, F.col("pts"))), F.lit(0)).cast("bigint").alias("visitor_sum"),
        F.coalesce(F.sum(F.when(neither, F.col("lines"))), F.lit(0)).cast("bigint").alias("other_lines"),
        F.sum("null_pts").cast("bigint").alias("null_pts"),
    )
    consistent = F.coalesce((F.col("home_sum") == F.col("home_team_score"))
                            & (F.col("visitor_sum") == F.col("visitor_team_score")), F.lit(False))
    return agg.select("game_id", "home_team_score", "home_sum", "visitor_team_score", "visitor_sum",
                      "other_lines", "null_pts", consistent.alias("consistent"))


def player_game_log(game_pages: DataFrame, stat_pages: DataFrame) -> DataFrame:
    """Every current line with its game's date, home or away, the opponent and the team's
    result ('W'/'L'; null when not final, tied, or the team is neither side)."""
    games = current_games(game_pages, ["game_date", "status", "home_team_id", "home_team_score",
                                       "visitor_team_id", "visitor_team_score"])
    lines = current_lines(stat_pages, ["player_id", "game_id", "team_id", "pts"])
    j = lines.join(games, "game_id")
    home = F.col("team_id") == F.col("home_team_id")
    visitor = F.col("team_id") == F.col("visitor_team_id")
    own = F.when(home, F.col("home_team_score")).when(visitor, F.col("visitor_team_score"))
    opp = F.when(home, F.col("visitor_team_score")).when(visitor, F.col("home_team_score"))
    final = F.col("status") == "Final"
    result = F.when(final & (own > opp), "W").when(final & (own < opp), "L")
    return j.select(
        "stat_id", "player_id", "game_id", "game_date", "team_id", home.alias("home"),
        F.when(home, F.col("visitor_team_id")).when(visitor, F.col("home_team_id")).alias("opponent_id"),
        "pts", result.alias("result"),
    )


def season_scoring_leaders(stat_pages: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` players by total points in each season (ties by player id), with games
    played and points per game.  Totals are summed per player first; only the ranking is a
    window, over one row per player and season, limited per partition before its shuffle."""
    totals = player_season_totals(stat_pages).select("player_id", "season", "games", "pts")
    w = Window.partitionBy("season").orderBy(F.col("pts").desc(), F.col("player_id").asc())
    ranked = totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("season", F.col("rank").cast("int"), "player_id", "games", "pts",
                         (F.col("pts") / F.col("games")).cast("double").alias("pts_per_game"))


def player_career_highs(stat_pages: DataFrame) -> DataFrame:
    """Each player's best single-game points, rebounds and assists over current lines, with
    the game of each (the earliest line wins a tie).  Null values never count."""
    lines = current_lines(stat_pages, ["player_id", "game_id", "pts", "reb", "ast"])
    aggs = []
    for c in ("pts", "reb", "ast"):
        best = F.max_by(F.struct(F.col(c).alias("v"), F.col("game_id").alias("g")),
                        F.when(F.col(c).isNotNull(), F.struct(F.col(c), -F.col("stat_id"))))
        aggs.append(best.alias(f"_{c}"))
    per = lines.groupBy("player_id").agg(*aggs)
    return per.select("player_id",
                      F.col("_pts.v").alias("max_pts"), F.col("_pts.g").alias("max_pts_game_id"),
                      F.col("_reb.v").alias("max_reb"), F.col("_reb.g").alias("max_reb_game_id"),
                      F.col("_ast.v").alias("max_ast"), F.col("_ast.g").alias("max_ast_game_id"))
