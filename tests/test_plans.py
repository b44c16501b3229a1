"""Physical-plan checks: broadcasts where dimensions join, no cartesian products, no Python
row UDFs, and no single-partition windows in the game jobs."""

import pytest

from courtline.plans import games, quality


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [games.clean_games, games.join_team_stats, games.build_master_games,
                                 games.dedupe_cross_source_games, quality.one_sided_games])
def test_game_plans(spark, tiny, job):
    plan = _plan(job(spark, tiny))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "SinglePartition" not in plan


def test_dimension_joins_broadcast(spark, tiny):
    df = games.join_team_stats(spark, tiny)
    df.collect()
    assert "BroadcastHashJoin" in _plan(df)


def test_filters_reach_the_scan(spark, tiny):
    df = games.load_box_score_parts(spark, tiny)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(source_file" in plan or "In(source_file" in plan
