"""Levels of form and the worth of statistics against exhaustive and direct solutions."""

import random

import numpy as np
import pytest

from varzea import schema
from varzea.plans import form


def plain_cost(points, penalty):
    best = [-penalty]
    for end in range(1, len(points) + 1):
        best.append(min(best[s] + penalty + float(np.var(points[s:end]) * (end - s)) for s in range(end)))
    return best[-1]


@pytest.mark.parametrize("penalty", [0.5, 20.0, 1e6])
def test_levels_have_the_lowest_cost(penalty):
    rng = random.Random(penalty)
    for length in (1, 2, 7, 60):
        points = np.array([rng.choice([0, 5, 9]) + rng.randint(0, 4) / 2 for _ in range(length)])
        cost, starts = form.best_levels(points, penalty)
        assert cost == pytest.approx(plain_cost(points, penalty), abs=1e-9)
        levels = np.split(points, starts[1:])
        assert starts[0] == 0 and cost == pytest.approx(sum(np.var(x) * len(x) for x in levels) + penalty * (len(levels) - 1), abs=1e-9)


def test_form_changes_follow_rounds_across_seasons(spark):
    rows = [(1, 2015, r, 20.0) for r in (2, 1, 3)] + [(1, 2014, r, 0.0) for r in (38, 10, 9)] + [(1, 2014, 1, None), (2, 2014, 1, float("nan")), (3, 2014, 5, 4.0)]
    found = {r.id_atleta: r for r in form.form_changes(spark.createDataFrame(rows, "id_atleta int, ano int, rodada int, pontos_num double")).collect()}
    assert found.keys() == {1, 3}
    assert (found[1].records, found[1].cost, found[1].current_level) == (6, 100.0, 20.0)
    assert [tuple(s) for s in found[1].level_starts] == [(2014, 9), (2015, 1)]


def test_weights_are_the_shortest_least_squares_solution(spark):
    rng, counters = np.random.default_rng(3), schema.COUNTER_COLUMNS
    values = rng.integers(0, 6, (300, len(counters)))
    values[:, 3], values[:, 5] = 0, 2 * values[:, 4]  # one counter never used, one a double of another
    values[0, 7] = 2_000_000
    points = values @ rng.integers(-5, 9, len(counters)) + rng.standard_normal(300)
    rows = [(2014 + i % 2, *map(int, v), float(p)) for i, (v, p) in enumerate(zip(values, points, strict=True))]
    rows += [(2014, *[None] * len(counters), 1.0), (2016, *[1] * len(counters), None)]
    table = spark.createDataFrame(rows, f"ano int, {', '.join(f'{c} int' for c in counters)}, pontos_num double")
    found = {(r.ano, r.statistic): (r.weight, r.records) for r in form.points_per_statistic(table).collect()}
    assert len(found) == 2 * len(counters)
    for season in (0, 1):
        expected = np.linalg.lstsq(values[season::2].astype(float), points[season::2], rcond=1e-12)[0]
        assert [found[2014 + season, c][0] for c in counters] == pytest.approx(expected.tolist(), abs=1e-6)
        assert found[2014 + season, counters[0]][1] == 150
