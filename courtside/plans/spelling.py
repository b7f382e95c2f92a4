"""Known team names close to a misspelt one, found through an index of deletions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.operators.records import explode_records
from courtside.plans.lists import normal_name

EDITS = 2


def shortened(text: Column) -> Column:
    """The texts that remain when one character is deleted."""
    places = F.when(F.char_length(text) > 0, F.sequence(F.lit(1), F.char_length(text))).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.concat(text.substr(F.lit(1), i - 1), text.substr(i + 1, F.char_length(text))))


def deletions(text: Column) -> Column:
    """Hashes of what remains of a text when up to two characters are deleted."""
    def hashes(texts: Column) -> Column:
        return F.transform(texts, lambda t: F.xxhash64(t))
    once = shortened(text)
    return F.array_distinct(F.concat(
        F.array(F.xxhash64(text)), hashes(once), F.flatten(F.transform(once, lambda t: hashes(shortened(t))))))


def near_names(typed: DataFrame, known: DataFrame) -> DataFrame:
    """Pairs of ``form`` and ``known_form`` that are at most two edits apart.

    Two texts within two insertions, deletions or replacements have a text in common that up to
    two deletions leave of each.  So candidates meet by equality, and only those are compared.
    """
    index = known.select("known_form", F.explode(deletions(F.col("known_form"))).alias("rest"))
    asked = typed.select("form", F.explode(deletions(F.col("form"))).alias("rest"))
    return asked.join(index, "rest").select("form", "known_form").distinct() \
        .where(F.levenshtein("form", "known_form") <= EDITS)


def misspelt_team_names(watchlists: DataFrame, game_pages: DataFrame) -> DataFrame:
    """Watchlist names that are no team's, with the known names at most two edits away.

    Names are compared without regard to case and spacing.  ``suggestion`` is the known name if
    there is exactly one so close; ``candidates`` counts them and ``lists`` the watchlists.
    """
    fields = {"home": "home_team.full_name", "visitor": "visitor_team.full_name"}
    known = explode_records(game_pages.where(F.col("data").isNotNull()), fields, keep=()) \
        .select(F.explode(F.array("home", "visitor")).alias("known")).where("known is not null").distinct() \
        .withColumn("known_form", normal_name("known"))
    typed = watchlists.where("team_name is not null").groupBy("team_name").agg(
        F.count_distinct("watchlist_id").alias("lists")).withColumn("form", normal_name("team_name"))
    unknown = typed.join(known, typed.form == known.known_form, "left_anti")
    close = near_names(unknown.select("form").distinct(), known.select("known_form").distinct()) \
        .join(known, "known_form").groupBy("form").agg(
            F.count(F.lit(1)).alias("candidates"), F.min("known").alias("name"))
    return unknown.join(close, "form", "left").select(
        "team_name", "lists", F.coalesce("candidates", F.lit(0)).alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("name")).alias("suggestion"))
