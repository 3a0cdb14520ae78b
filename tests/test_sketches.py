"""Approximate jobs against exact answers."""

from pyspark.sql import functions as F

from varzea import jobs
from varzea.plans import rounds


def test_approx_players_by_club_within_five_percent(spark, small_dir):
    approx = {(r.id_clube, r.ano): r.players for r in jobs.approx_players_by_club(spark, small_dir).collect()}
    scouts = jobs.clean_scouts(spark, small_dir)
    exact = {
        (r.id_clube, r.ano): r.n
        for r in scouts.where(F.col("id_clube").isNotNull() & F.col("ano").isNotNull())
        .groupBy("id_clube", "ano")
        .agg(F.countDistinct("id_atleta").alias("n"))
        .collect()
    }
    assert approx.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.05 * n


def test_quartiles_are_within_one_percent_rank(spark, small_dir):
    records = rounds.round_records(jobs.clean_scouts(spark, small_dir))
    got = rounds.approx_points_quantiles(records).collect()
    values = {}
    for r in records.where(F.col("pontos_num").isNotNull()).select("ano", "pontos_num").collect():
        values.setdefault(r.ano, []).append(r.pontos_num)
    assert {r.ano for r in got} == set(values)
    for r in got:
        season = sorted(values[r.ano])
        n = len(season)
        at_most = sum(1 for v in season if v <= r.value)
        below = sum(1 for v in season if v < r.value)
        assert r.value in season
        assert below - 0.01 * n <= r.q * n <= at_most + 0.01 * n
