"""Forecasts, best teams and merged careers against brute force and rows worked out by hand."""

import itertools
import random

import pandas as pd
import pytest

from tests.helpers import bag
from varzea.plans import graphs, picks

TEAM = picks.TEAM
RECORDS = "id_atleta int, ano int, rodada int, pontos_num double"


@pytest.mark.parametrize("seed", range(4))
def test_best_team_is_the_best_of_all_teams(seed):
    rng = random.Random(seed)
    rows = [
        (len(TEAM) * n + i, position, rng.randint(0, 12), rng.choice([-1.5, 0.0, 2.25, 3.5, 7.0]))
        for i, (position, places) in enumerate(TEAM.items())
        for n in range(places + 1)
    ]
    players = pd.DataFrame(rows, columns=["id_atleta", "posicao", "cents", "pontos_num"])
    budget = rng.randint(40, 80)
    choices = [itertools.combinations([r for r in rows if r[1] == position], places) for position, places in TEAM.items()]
    teams = [sum(team, ()) for team in itertools.product(*choices)]
    most = max((sum(p[3] for p in t) for t in teams if sum(p[2] for p in t) <= budget), default=None)
    found = picks.best_team(players, budget)
    assert (found and found[0]) == most
    if found:
        chosen = players[players["id_atleta"].isin(found[2])]
        assert (chosen["posicao"].value_counts().to_dict(), chosen["cents"].sum() / 100) == (TEAM, found[1])
        assert found[1] * 100 <= budget and chosen["pontos_num"].sum() == most


def test_best_lineup_needs_every_position(spark):
    full = [position for position, places in TEAM.items() for _ in range(places)]
    rows = [(n, 2014, 1, position, 5.0, 2.0) for n, position in enumerate(full)]
    rows += [(n, 2014, 2, position, 5.0, 2.0) for n, position in enumerate(full[1:])]
    rows += [(50, 2014, 1, "Meia", 1.0, 9.0), (51, 2014, 1, "Meia", 99.0, 90.0), (52, 2014, 1, "Meia", 1.0, float("nan"))]
    scouts = spark.createDataFrame(rows, "id_atleta int, ano int, rodada int, posicao string, preco float, pontos_num double")
    (found,) = picks.best_lineup_per_round(scouts, scouts.drop("posicao")).collect()
    assert (found.ano, found.rodada, found.points, found.price) == (2014, 1, 31.0, 56.0)
    assert 50 in found.players and len(found.players) == 12
    assert picks.best_lineup_per_round(scouts, scouts.drop("posicao"), budget=50.0).count() == 0


def test_forecasts_use_earlier_rounds_only(spark):
    # Made-up players who always score the same.
    rows = [(p, year, r, float(p)) for p in (1, 5, 9) for year in (2017, 2018) for r in (1, 2, 3)]
    rows += [(7, 2018, 1, None), (7, 2018, 2, float("inf"))]

    def forecast(changed):
        found, error = picks.next_round_points_forecast(spark.createDataFrame(changed, RECORDS), 2018)
        return {(r.id_atleta, r.rodada): r.forecast for r in found.collect()}, error.first()

    before, error = forecast(rows)
    assert before == {(p, r): float(p) for p in (1, 5, 9) for r in (1, 2, 3)} | {(7, 1): 5.0, (7, 2): 5.0}
    assert error.forecast_error == 0.0 and error.median_error > 2
    after, _ = forecast([(p, y, r, 100.0 if (y, r) >= (2018, 2) else v) for p, y, r, v in rows])
    assert {k: v for k, v in after.items() if k[1] <= 2} == {k: v for k, v in before.items() if k[1] <= 2}
    assert forecast([])[0] == {} and forecast([(1, 2018, 1, 3.0)])[0] == {(1, 1): 0.0}


def test_careers_of_one_person_are_merged(spark):
    records = [(1, 2014, 1, 2.0, 1), (2, 2014, 1, 3.0, 0), (2, 2016, 4, None, None), (3, 2015, 1, None, None)]
    clusters = spark.createDataFrame([(1, 1, 2), (2, 1, 2)], "id_atleta int, cluster_id int, size long")
    found = graphs.merged_player_careers(spark.createDataFrame(records, RECORDS + ", gol int"), clusters)
    assert bag(found.collect()) == bag([(1, [1, 2], 2014, 2016, 2, 2, 3.0, 1), (3, [3], 2015, 2015, 1, 1, None, 0)])


def test_a_season_is_played_with_known_prices_and_forecasts(spark):
    full = [position for position, places in TEAM.items() for _ in range(places)]
    # Made-up players: number 50 is forecast to score most but costs more than the first round's money.
    players = [(n, p, 5.0, 6.0, 2.0) for n, p in enumerate(full)] + [(50, "Meia", 50.0, None, 90.0), (51, "Meia", float("nan"), 1.0, 99.0)]
    rows = [(n, 2018, r, position, preco, 1.5, known, forecast) for n, position, known, preco, forecast in players for r in (2, 1)]
    fields = "id_atleta int, ano int, rodada int, posicao string, preco float, pontos_num double, known_price float, forecast double"
    table = spark.createDataFrame(rows, fields)
    played = picks.season_team_backtest(table, table, table, table, budget=100.0).orderBy("rodada").collect()
    assert [(r.rodada, r.budget, r.price, r.expected, r.points, 50 in r.players) for r in played] == [
        (1, 100.0, 60.0, 24.0, 18.0, False),
        (2, 112.0, 105.0, 112.0, 18.0, True),
    ]
    assert picks.season_team_backtest(table, table, table, table, budget=59.0).count() == 0
