"""Picking a team: the points a player can be expected to score, and the best team in hindsight."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from varzea.plans.rounds import KEYS

# Earlier rounds of a player that a forecast looks at.
RECENT_ROUNDS = 5
# How far a forecast may follow the player's recent points instead of everyone's median.
WEIGHTS = [0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]

# Players of each position in a team.
TEAM = {"Goleiro": 1, "Lateral": 2, "Zagueiro": 2, "Meia": 3, "Atacante": 3, "Tecnico": 1}


def _finite(c: str):
    return F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))


def next_round_points_forecast(records: DataFrame, season: int) -> tuple[DataFrame, DataFrame]:
    """Forecast the points of every round record of ``season`` from earlier rounds.

    A forecast lies between the median points of all earlier seasons and the
    median of the player's last rounds. How near it is to the latter is learnt
    from the earlier seasons, by mean absolute error. Returns the forecasts and
    one row with their error and that of always answering the overall median.
    """
    recent = Window.partitionBy("id_atleta").orderBy("ano", "rodada").rowsBetween(-RECENT_ROUNDS, -1)
    scores = F.sort_array(F.collect_list(F.when(_finite("pontos_num"), F.col("pontos_num"))).over(recent))
    known = records.select(*KEYS, "pontos_num").withColumn("scores", scores)
    # The lower middle value, so that very large points cannot overflow.
    usual = F.get("scores", F.floor((F.size("scores") - 1) / 2).cast("int"))

    earlier = known.where((F.col("ano") < season) & _finite("pontos_num"))
    median = earlier.agg(F.median("pontos_num")).first()[0] or 0.0

    def forecast(weight: float):
        return F.coalesce(usual * weight + F.lit(median * (1 - weight)), F.lit(median))

    errors = earlier.agg(*[F.avg(F.abs(forecast(w) - F.col("pontos_num"))) for w in WEIGHTS]).first()
    weight = min(zip(errors, WEIGHTS, strict=True))[1] if errors[0] is not None else 0.0
    found = known.where(F.col("ano") == season).select(*KEYS, "pontos_num", forecast(weight).alias("forecast"))
    error = found.where(_finite("pontos_num")).agg(
        F.avg(F.abs(F.col("forecast") - F.col("pontos_num"))).alias("forecast_error"),
        F.avg(F.abs(F.lit(median) - F.col("pontos_num"))).alias("median_error"),
    )
    return found, error


def best_lineup_per_round(clean_scouts: DataFrame, records: DataFrame, budget: float = 100.0) -> DataFrame:
    """The team with the most points that ``budget`` could buy in each round.

    A player's position is the first of those reported for the round. Of players
    with one position and price only as many as the team has places can matter,
    so a round's task never holds more rows than there are prices.
    """
    cents = math.floor(round(budget * 100, 6))
    positions = clean_scouts.where(F.col("posicao").isNotNull()).groupBy(*KEYS).agg(F.min("posicao").alias("posicao"))
    price = F.round(F.round("preco", 2).cast("double") * 100).cast("long")
    places = F.create_map(*[F.lit(x) for pair in TEAM.items() for x in pair])
    candidates = (
        records.where(_finite("pontos_num") & _finite("preco") & (F.col("preco") >= 0) & (F.col("preco") <= budget + 1))
        .select(*KEYS, "pontos_num", price.alias("cents"))
        .where(F.col("cents") <= cents)
        .join(positions.where(F.col("posicao").isin(list(TEAM))), KEYS)
    )
    best = Window.partitionBy("ano", "rodada", "posicao", "cents").orderBy(F.desc("pontos_num"), "id_atleta")
    useful = candidates.withColumn("n", F.row_number().over(best)).where(F.col("n") <= F.element_at(places, F.col("posicao")))

    def solve(players: pd.DataFrame) -> pd.DataFrame:
        team = best_team(players, cents)
        row = [] if team is None else [(players["ano"].iloc[0], players["rodada"].iloc[0], *team)]
        return pd.DataFrame(row, columns=["ano", "rodada", "points", "price", "players"])

    return useful.groupBy("ano", "rodada").applyInPandas(solve, "ano int, rodada int, points double, price double, players array<int>")


def season_team_backtest(
    clean_scouts: DataFrame, records: DataFrame, forecasts: DataFrame, known_prices: DataFrame, budget: float = 100.0
) -> DataFrame:
    """Play a season as a manager who picks each round's team by forecast, at the prices known before it.

    The team is the one with the highest sum of forecasts that the money can
    buy; afterwards it changes by what the picked players' prices did.
    ``forecasts`` decides the season. As in :func:`best_lineup_per_round`, a
    round's task holds no more players than there are prices.
    """
    positions = clean_scouts.where(F.col("posicao").isin(list(TEAM))).groupBy(*KEYS).agg(F.min("posicao").alias("posicao"))
    cents = lambda c: F.round(F.round(c, 2).cast("double") * 100).cast("long")
    places = F.create_map(*[F.lit(x) for pair in TEAM.items() for x in pair])
    candidates = (
        forecasts.select(*KEYS, "forecast")
        .join(known_prices.where(_finite("known_price") & (F.col("known_price") >= 0)).select(*KEYS, cents("known_price").alias("cents")), KEYS)
        .join(records.select(*KEYS, "preco", "pontos_num"), KEYS)
        .join(positions, KEYS)
        .withColumn("gain", F.when(_finite("preco"), cents("preco") - F.col("cents")).otherwise(0))
        .withColumn("points", F.when(_finite("pontos_num"), F.col("pontos_num")).otherwise(0.0))
    )
    best = Window.partitionBy("ano", "rodada", "posicao", "cents").orderBy(F.desc("forecast"), "id_atleta")
    useful = candidates.withColumn("n", F.row_number().over(best)).where(F.col("n") <= F.element_at(places, F.col("posicao")))

    def play(season: pd.DataFrame) -> pd.DataFrame:
        money, rows = math.floor(round(budget * 100, 6)), []
        for rodada, players in season.groupby("rodada"):  # in ascending order
            offered = players[players["cents"] <= money]
            team = best_team(offered.assign(pontos_num=offered["forecast"]), money) if money >= 0 else None
            if team is not None:
                picked = offered[offered["id_atleta"].isin(team[2])]
                rows.append((rodada, money / 100, team[1], team[0], math.fsum(picked["points"]), team[2]))
                money += int(picked["gain"].sum())
        return pd.DataFrame(rows, columns=["rodada", "budget", "price", "expected", "points", "players"])

    return useful.select("ano", "rodada", "id_atleta", "posicao", "cents", "forecast", "gain", "points").groupBy("ano").applyInPandas(
        play, "rodada int, budget double, price double, expected double, points double, players array<int>"
    )


def best_team(players: pd.DataFrame, budget: int) -> tuple[float, float, list[int]] | None:
    """(points, price, ids) of the best team of (id_atleta, posicao, cents, pontos_num), or None if there is none.

    ``best[p]`` is the most points that the players chosen so far reach for
    exactly p cents. Positions are filled one after another, player by player,
    and each improvement is noted to find the team afterwards.
    """
    best = np.full(budget + 1, -np.inf)
    best[0] = 0.0
    notes = []
    for position, places in TEAM.items():
        filled = [best] + [np.full(budget + 1, -np.inf) for _ in range(places)]
        for player in _not_outdone(players[players["posicao"] == position], places):
            for place in range(places, 0, -1):
                offer = filled[place - 1][: budget + 1 - player.cents] + player.pontos_num
                now = filled[place][player.cents :]
                better = offer > now
                now[better] = offer[better]
                notes.append((position, place, player, np.packbits(better)))
        best = filled[places]
    if best.max() == -np.inf:
        return None
    price, team = int(best.argmax()), []
    wanted = [(position, place) for position, places in TEAM.items() for place in range(1, places + 1)]
    for position, place, player, better in reversed(notes):
        at = price - player.cents
        if wanted and (position, place) == wanted[-1] and at >= 0 and better[at >> 3] >> (7 - (at & 7)) & 1:
            team.append(player)
            price = at
            wanted.pop()
    return math.fsum(p.pontos_num for p in team), sum(p.cents for p in team) / 100, sorted(int(p.id_atleta) for p in team)


def _not_outdone(players: pd.DataFrame, places: int) -> list:
    """Players for whom fewer than ``places`` others are as cheap and as good."""
    kept, top = [], []
    for player in players.sort_values(["cents", "pontos_num", "id_atleta"], ascending=[True, False, True]).itertuples():
        if len(top) < places or player.pontos_num > top[0]:
            kept.append(player)
            top = sorted([*top, player.pontos_num])[-places:]
    return kept
