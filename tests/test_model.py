"""The home-win model: features see only earlier games, and it beats the base rate."""

import os

from pyspark.sql import functions as F

from courtside.plans import model
from courtside.sources.landed import read_table


def test_form_uses_only_earlier_games(spark, odd):
    form = model.team_form(read_table(spark, odd, "game_pages"))
    firsts = form.where(F.col("history") == 0)
    assert firsts.count() > 0
    assert firsts.where(F.col("win_share").isNotNull() | F.col("margin").isNotNull()).count() == 0


def test_held_out_accuracy_beats_base_rate(spark, data_root):
    pages = read_table(spark, os.path.join(data_root, "sf0.1"), "game_pages")
    scored = model.home_win_model(pages).cache()
    n = scored.count()
    accuracy = scored.where(F.col("predicted") == F.col("home_won")).count() / n
    home_rate = scored.agg(F.avg("home_won")).first()[0]
    assert n > 500
    assert accuracy > max(home_rate, 1 - home_rate)


def test_needs_an_earlier_season(spark, odd):
    import pytest
    features = model.game_features(read_table(spark, odd, "game_pages"))
    first = features.agg(F.min("season")).first()[0]
    with pytest.raises(ValueError):
        model.train_home_win_model(features, test_season=first)
