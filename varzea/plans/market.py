"""Player prices and availability: what players and transfers are worth, and how far a status can be trusted."""

from __future__ import annotations

import bisect

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from varzea.functions import exact_sum, to_int
from varzea.plans.cleaning import CLEAN_SCOUTS_SQL, scout_columns
from varzea.plans.rounds import KEYS, PLAYER_ROUND_POINTS_SQL
from varzea.plans.sqltext import float_rule, int_rule


def transfer_value_by_club(moves: DataFrame, records: DataFrame) -> DataFrame:
    """Money spent and received by each club in each season.

    A move of ``player_club_moves`` costs the player's price in the first round
    of the new season that has a finite one. Moves without a price count as
    moves and as ``unpriced``, and add nothing to the sums.
    """
    finite = F.col("preco").isNotNull() & ~F.isnan("preco") & (F.abs("preco") < float("inf"))
    prices = records.where(finite).groupBy("id_atleta", "ano").agg(F.min_by("preco", "rodada").cast("double").alias("price"))
    priced = moves.join(prices, ["id_atleta", "ano"], "left")
    ends = priced.select(F.col("to_clube").alias("id_clube"), "ano", "price", F.lit(True).alias("arrives")).unionByName(
        priced.select(F.col("from_clube").alias("id_clube"), "ano", "price", F.lit(False).alias("arrives"))
    )
    arrives = F.col("arrives")
    return ends.groupBy("id_clube", "ano").agg(
        F.coalesce(exact_sum(F.when(arrives, F.col("price"))), F.lit(0.0)).alias("spent"),
        F.coalesce(exact_sum(F.when(~arrives, F.col("price"))), F.lit(0.0)).alias("received"),
        F.count_if(arrives).alias("moves_in"),
        F.count_if(~arrives).alias("moves_out"),
        F.count_if(F.col("price").isNull()).alias("unpriced"),
    )


def player_round_availability(scouts_raw: DataFrame, records: DataFrame) -> DataFrame:
    """The latest reported status of each player and round, and whether the player scored.

    The latest rows are those with the largest (mes, dia), NULL being oldest;
    if they disagree, each status has a row. A player scored if the round's
    points are not 0.
    """
    oldest = F.lit(-(2**40))
    date = F.struct(*[F.coalesce(to_int(c).cast("long"), oldest).alias(c) for c in ("mes", "dia")])
    # One row for each status of a player-round is left before the dates are compared.
    reported = (
        scouts_raw.select(*scout_columns(KEYS), F.col("Status").alias("status"), date.alias("date"))
        .where(F.col("id_atleta").isNotNull() & F.col("ano").isNotNull() & F.col("rodada").isNotNull())
        .groupBy(*KEYS, "status")
        .agg(F.max("date").alias("date"))
    )
    latest = reported.groupBy(*KEYS).agg(F.max("date").alias("date"))
    return (
        reported.join(latest, [*KEYS, "date"])
        .join(records.select(*KEYS, "pontos_num"), KEYS)
        .select(*KEYS, "status", "pontos_num", (F.col("pontos_num") != 0).alias("scored"))
    )


def status_reliability(availability: DataFrame) -> DataFrame:
    """For each status, the share of player-rounds in which the player scored."""
    return availability.groupBy("status").agg(
        F.count("*").alias("rows"), (F.count_if("scored") / F.count("*")).alias("scored_share")
    )


def price_known_at_round(scouts_raw: DataFrame) -> DataFrame:
    """The price a manager could see before each round record.

    A record's date is the earliest date of its raw rows. Of the prices that
    were reported before that date for an earlier round, the one for the
    latest round counts, in its latest report; later corrections do not.
    """
    price = F.col("preco")
    finite = price.isNotNull() & ~F.isnan(price) & (F.abs(price) < float("inf"))
    reports = (
        scouts_raw.select(*scout_columns([*KEYS, "preco"]), to_int("mes").alias("mes"), to_int("dia").alias("dia"))
        .where(F.col("id_atleta").isNotNull() & F.col("ano").isNotNull() & F.col("rodada").isNotNull())
        .groupBy(*KEYS, "mes", "dia")
        .agg(F.max(F.when(finite, price)).alias("preco"))
    )
    return reports.groupBy("id_atleta").applyInArrow(
        known_prices, "id_atleta int, ano int, rodada int, known_price float, known_ano int, known_rodada int"
    )


def known_prices(reports: pa.Table) -> pa.Table:
    """:func:`price_known_at_round` for one player, whose reports have one row for each round and date."""
    rows = reports.to_pylist()
    dated = sorted(
        ((r["ano"], r["mes"], r["dia"]), (r["ano"], r["rodada"]), r["preco"])
        for r in rows
        if r["mes"] is not None and r["dia"] is not None
    )
    first: dict[tuple, tuple] = {}
    for date, of, _ in dated:
        first.setdefault(of, date)
    known = {(r["ano"], r["rodada"]): (None, None, None) for r in rows}
    prices: dict[tuple, float] = {}
    priced, read = [], 0
    for date, of in sorted((date, of) for of, date in first.items()):
        while dated[read][0] < date:
            _, other, price = dated[read]
            if price is not None:
                if other not in prices:
                    bisect.insort(priced, other)
                prices[other] = price
            read += 1
        if at := bisect.bisect_left(priced, of):
            latest = priced[at - 1]
            known[of] = (prices[latest], *latest)
    player = rows[0]["id_atleta"]
    columns = zip(*((player, *of, *found) for of, found in known.items()), strict=True)
    names = ["id_atleta", "ano", "rodada", "known_price", "known_ano", "known_rodada"]
    kinds = [pa.float32() if name == "known_price" else pa.int32() for name in names]
    return pa.table([pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)], names)


def best_value_players(clean_scouts: DataFrame, records: DataFrame) -> DataFrame:
    """Players of each season and position whom nobody beats on both price and points.

    The price is the last finite one of the season. Only the best points at
    each price are compared with those of cheaper players, so no task holds
    more rows than there are prices.
    """
    finite = lambda c: F.col(c).isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    positions = clean_scouts.groupBy("id_atleta", "ano").agg(F.min("posicao").alias("posicao"))
    players = (
        records.groupBy("id_atleta", "ano")
        .agg(
            F.round(F.max_by("preco", F.when(finite("preco"), F.col("rodada"))).cast("double"), 2).alias("price"),
            F.round(exact_sum(F.when(finite("pontos_num"), F.col("pontos_num"))), 2).alias("points"),
        )
        .join(positions, ["id_atleta", "ano"])
        .where(F.col("posicao").isNotNull() & F.col("price").isNotNull() & F.col("points").isNotNull())
    )
    cheaper = Window.partitionBy("ano", "posicao").orderBy("price").rowsBetween(Window.unboundedPreceding, -1)
    best = (
        players.groupBy("ano", "posicao", "price")
        .agg(F.max("points").alias("points"))
        .withColumn("before", F.max("points").over(cheaper))
        .where(F.col("before").isNull() | (F.col("points") > F.col("before")))
        .drop("before")
    )
    return players.join(best, ["ano", "posicao", "price", "points"]).select("ano", "posicao", "id_atleta", "price", "points")


PRICE_KNOWN_AT_ROUND_SQL = f"""
WITH reports AS (
  SELECT {int_rule('AtletaID')} AS id_atleta, {int_rule('ano')} AS ano, {int_rule('Rodada')} AS rodada,
         {int_rule('mes')} AS mes, {int_rule('dia')} AS dia, {float_rule('Preco')} AS preco
  FROM scouts_brutos),
records AS (
  SELECT id_atleta, ano, rodada, min([ano, mes, dia]) FILTER (mes IS NOT NULL AND dia IS NOT NULL) AS date
  FROM reports WHERE id_atleta IS NOT NULL AND ano IS NOT NULL AND rodada IS NOT NULL GROUP BY ALL),
known AS (
  SELECT r.id_atleta, r.ano, r.rodada, max([p.ano, p.rodada, p.mes, p.dia, p.preco]::DOUBLE[]) AS best
  FROM records r JOIN reports p ON r.id_atleta = p.id_atleta AND [p.ano, p.rodada] < [r.ano, r.rodada] AND [p.ano, p.mes, p.dia] < r.date
  WHERE p.mes IS NOT NULL AND p.dia IS NOT NULL AND isfinite(p.preco) AND p.rodada IS NOT NULL GROUP BY ALL)
SELECT id_atleta, ano, rodada, best[5]::FLOAT AS known_price, best[1]::INTEGER AS known_ano, best[2]::INTEGER AS known_rodada
FROM records LEFT JOIN known USING (id_atleta, ano, rodada)
"""

BEST_VALUE_PLAYERS_SQL = f"""
WITH positions AS (SELECT id_atleta, ano, min(posicao) AS posicao FROM ({CLEAN_SCOUTS_SQL}) GROUP BY ALL),
players AS (
  SELECT id_atleta, ano, round(arg_max(preco, rodada) FILTER (isfinite(preco))::DOUBLE, 2) AS price,
         round(sum(pontos_num) FILTER (isfinite(pontos_num)), 2) AS points
  FROM ({PLAYER_ROUND_POINTS_SQL}) GROUP BY ALL),
found AS (
  SELECT * FROM players JOIN positions USING (id_atleta, ano)
  WHERE posicao IS NOT NULL AND price IS NOT NULL AND points IS NOT NULL)
SELECT ano, posicao, id_atleta, price, points FROM found p
WHERE NOT EXISTS (
  SELECT 1 FROM found o WHERE o.ano = p.ano AND o.posicao = p.posicao AND o.price <= p.price AND o.points >= p.points
  AND (o.price < p.price OR o.points > p.points))
"""
