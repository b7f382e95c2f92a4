"""The physical plans keep the properties the jobs rely on at scale."""

import pytest

from courtside.plans import lines, reports
from courtside.sources.landed import read_table


@pytest.fixture()
def plan_of(spark):
    previous = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")

    def plan(df):
        return df._jdf.queryExecution().executedPlan().toString()
    yield plan
    spark.conf.set("spark.sql.maxMetadataStringLength", previous)


def _read_schemas(plan):
    return [line.split("ReadSchema: ", 1)[1] for line in plan.splitlines() if "ReadSchema: " in line]


def test_flagship_prunes_and_pushes_down(spark, odd, plan_of):
    df = reports.box_score_report(read_table(spark, odd, "game_pages"), read_table(spark, odd, "stat_pages"))
    plan = plan_of(df)
    schemas = _read_schemas(plan)
    assert len(schemas) == 2
    for schema in schemas:
        for unused in ("fg_pct", "abbreviation", "height_feet", "postseason", "conference"):
            assert unused not in schema, (unused, schema)
    assert "PushedFilters: [In(feed" in plan or "PushedFilters: [IsNotNull(feed), In(feed" in plan
    assert plan.count("partial_max_by") == 2


def test_top_k_limits_before_the_shuffle(spark, odd, plan_of):
    plan = plan_of(lines.top_scoring_performances(read_table(spark, odd, "stat_pages")))
    limits = [line for line in plan.splitlines() if "WindowGroupLimit" in line]
    assert any(line.rstrip().endswith("Partial") for line in limits), limits


def test_distinct_players_sketch_is_partial(spark, odd, plan_of):
    plan = plan_of(lines.distinct_players_approx(read_table(spark, odd, "stat_pages")))
    assert "partial_hll_sketch_agg" in plan
