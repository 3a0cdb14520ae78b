"""Results for values at the edge of what the raw exports can hold, worked out by hand."""

import random

import pytest

from varzea.functions import exact_sum
from varzea.operators.components import connected_components
from varzea.plans import  quality, rosters, rounds, serving
from tests.helpers import bag, raw_frame, raw_scouts

ROSTER = "id_atleta int, atleta string, id_clube int, id_posicao string, ano int, posicao string"


def test_a_shuffled_chain_is_one_component(spark):
    nodes = random.Random(1).sample(range(10**6), 2000)
    chain = spark.createDataFrame(list(zip(nodes, nodes[1:], strict=False)), "src long, dst long")
    found = connected_components(chain)
    assert found.count() == 2000
    assert {r.component for r in found.select("component").distinct().collect()} == {min(nodes)}
    with pytest.raises(RuntimeError):
        connected_components(chain, max_rounds=1)


def test_player_zero_is_found_without_its_digit(spark):
    ids = raw_frame(spark, ["id"], [(".5",), ("0",), ("7",), (None,)])
    assert ids.where(serving.id_text_prefilter("id", 0)).count() == 2


def test_sums_keep_very_large_and_very_small_values(spark):
    values = spark.createDataFrame([("a", 1e30), ("a", 1.0), ("b", 1e-12), ("c", 0.1), ("c", 0.2), ("c", 0.0)], "k string, x double")
    assert {r.k: r.s for r in values.groupBy("k").agg(exact_sum("x").alias("s")).collect()} == {"a": 1e30, "b": 1e-12, "c": 0.3}


def test_a_club_without_known_players_has_zeros(spark):
    rows = [(None, "x", 10, "1", 2014, "Goleiro"), (1, "y", 11, "1", 2014, "Goleiro")]
    found = rosters.position_club_matrix(spark.createDataFrame(rows, ROSTER)).collect()
    assert {r.id_clube: r.goleiro for r in found} == {10: 0, 11: 1}


def test_rounds_at_the_ends_of_the_integer_range(spark):
    last = 2**31 - 1
    records = spark.createDataFrame([(1, 2014, 0, 1), (1, 2014, last, 1), (2, 2014, -last - 1, 1)], "id_atleta int, ano int, rodada int, gol int")
    missed = {r.id_atleta: r.missed for r in rounds.first_last_round(records).collect()}
    assert missed == {1: last - 1, 2: 0}
    streaks = {r.id_atleta: (r.length, r.start_round) for r in rounds.longest_scoring_streak(records).collect()}
    assert streaks == {1: (1, 0), 2: (1, -last - 1)}


def test_quality_reports_of_an_empty_table_are_zero(spark):
    profile = quality.cast_failure_profile(raw_scouts(spark, [{}]).limit(0)).collect()
    assert {(r.total, r.nulls, r.na, r.failed, r.fractional) for r in profile} == {(0, 0, 0, 0, 0)}


def test_players_on_one_side_only(spark):
    scouts = spark.createDataFrame([(1, 2014), (1, 2014), (3, 2014), (None, 2014)], "id_atleta int, ano int")
    rostered = spark.createDataFrame([(1, 2014), (1, 2015), (2, 2014), (None, 2014)], "id_atleta int, ano int")
    assert bag(quality.rostered_without_scouts(scouts, rostered).collect()) == [(1, 2015), (2, 2014)]
    assert bag(quality.unknown_player_scouts(scouts, rostered).collect()) == [(3, 2014, 1)]
