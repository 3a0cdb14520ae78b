"""Physical plan checks on the flagship job."""

import pytest

from varzea import jobs


@pytest.fixture(scope="module")
def fact_plan(spark, small_dir):
    df = jobs.player_round_fact(spark, small_dir)
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_plan_has_no_python_or_cartesian_steps(fact_plan):
    assert "BatchEvalPython" not in fact_plan
    assert "ArrowEvalPython" not in fact_plan
    assert "CartesianProduct" not in fact_plan
    assert "BroadcastNestedLoopJoin" not in fact_plan
    assert "SinglePartition" not in fact_plan


def test_fact_scan_reads_only_needed_columns(spark, small_dir):
    df = jobs.player_round_fact(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "avg_Points" not in plan and "home_score_x" not in plan and "Apelido:string,ClubeID" not in plan


def test_career_lookup_filters_before_the_joins(spark, small_dir):
    df = jobs.player_career_lookup(spark, small_dir, player_id=8606)
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    # The player filter reaches both the scout and the roster scans.
    assert optimized.count("8606") >= 2


def test_career_lookup_pushes_id_text_to_the_scan(spark, small_dir):
    df = jobs.player_career_lookup(spark, small_dir, player_id=8606)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "StringContains(AtletaID,8606)" in plan
    assert "StringContains(ID,8606)" in plan
