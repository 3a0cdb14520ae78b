"""Round records and the statistics built on them.

A round record is one row per (player, season, round): clean scouts can hold
several conflicting versions of one player-round (re-exports, corrections), so
each value is reduced to its largest version (club id to the smallest) before
anything is summed. Every statistic below starts from these records, which are
produced by one partially-aggregated shuffle; a hot player therefore never
lands in one task with all of its raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from varzea import schema
from varzea.functions import exact_mean, exact_sum, to_float
from varzea.operators import equi_join
from varzea.operators.ranking import rank_by_value
from varzea.plans import sqltext
from varzea.plans.cleaning import CLEAN_CLUBS_SQL, CLEAN_ROSTERS_SQL, CLEAN_SCOUTS_SQL

KEYS = ["id_atleta", "ano", "rodada"]
COUNTERS = schema.COUNTER_COLUMNS


def round_records(clean_scouts: DataFrame) -> DataFrame:
    """One record per (id_atleta, ano, rodada), all three non-NULL.

    pontos_num is the largest ``pontos`` read as a double by the float text
    rule; counters, price and price change take their largest value, the club
    id its smallest; versions counts the distinct clean rows of the key.
    """
    keyed = clean_scouts.where(F.col("id_atleta").isNotNull() & F.col("ano").isNotNull() & F.col("rodada").isNotNull())
    return keyed.groupBy(*KEYS).agg(
        F.min("id_clube").alias("id_clube"),
        F.max(to_float("pontos", "double")).alias("pontos_num"),
        F.max("preco").alias("preco"),
        F.max("preco_variacao").alias("preco_variacao"),
        F.count(F.lit(1)).alias("versions"),
        *[F.max(c).alias(c) for c in COUNTERS],
    )


def round_participation(records: DataFrame) -> DataFrame:
    """Players, clubs and records with points per season and round."""
    return records.groupBy("ano", "rodada").agg(
        F.count(F.lit(1)).alias("players"),
        F.countDistinct("id_clube").alias("clubs"),
        F.count("pontos_num").alias("with_points"),
    )


def price_change_leaders(records: DataFrame, top: int = 5) -> DataFrame:
    """Per season and round, the ``top`` largest price rises and falls, ties at the cut included."""
    cols = ["ano", "rodada", "id_atleta", "preco_variacao"]
    priced = records.select(*cols)
    rises = rank_by_value(priced, ["ano", "rodada"], "preco_variacao", True, top).select(
        "ano", "rodada", F.lit("rise").alias("direction"), "id_atleta", "preco_variacao", "rank"
    )
    falls = rank_by_value(priced, ["ano", "rodada"], "preco_variacao", False, top).select(
        "ano", "rodada", F.lit("fall").alias("direction"), "id_atleta", "preco_variacao", "rank"
    )
    return rises.unionByName(falls)


def points_per_price(records: DataFrame) -> DataFrame:
    """Mean price, points and points per unit of price for each player and season."""
    priced = records.where(F.col("pontos_num").isNotNull() & F.col("preco").isNotNull() & (F.col("preco") > 0))
    return priced.groupBy("id_atleta", "ano").agg(
        exact_mean("preco").alias("mean_price"),
        exact_sum("pontos_num").alias("points"),
        (exact_sum("pontos_num") / exact_sum("preco")).alias("value"),
    )


def longest_scoring_streak(records: DataFrame) -> DataFrame:
    """Longest run of consecutive rounds with a goal, per player and season (earliest if tied)."""
    scored = records.where(F.col("gol") >= 1).select("id_atleta", "ano", "rodada")
    order = Window.partitionBy("id_atleta", "ano").orderBy("rodada")
    runs = scored.withColumn("run", F.col("rodada").cast("long") - F.row_number().over(order))
    streaks = runs.groupBy("id_atleta", "ano", "run").agg(
        F.count(F.lit(1)).cast("int").alias("length"), F.min("rodada").alias("start_round")
    )
    best = streaks.groupBy("id_atleta", "ano").agg(
        F.max(F.struct(F.col("length"), (-F.col("start_round").cast("long")).alias("neg_start"))).alias("best")
    )
    return best.select(
        "id_atleta", "ano", F.col("best.length").alias("length"), (-F.col("best.neg_start")).cast("int").alias("start_round")
    )


def player_season_totals(records: DataFrame) -> DataFrame:
    """Per player and season: rounds, points, mean points and every counter summed."""
    return records.groupBy("id_atleta", "ano").agg(
        F.count(F.lit(1)).alias("rounds"),
        exact_sum("pontos_num").alias("points"),
        exact_mean("pontos_num").alias("avg_points"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in COUNTERS],
    )


def cumulative_points_by_round(records: DataFrame) -> DataFrame:
    """Running point total, running mean and rounds so far for each player-season."""
    upto = Window.partitionBy("id_atleta", "ano").orderBy("rodada").rowsBetween(Window.unboundedPreceding, 0)
    total = F.coalesce(exact_sum("pontos_num", upto), F.lit(0.0))
    scored = F.count("pontos_num").over(upto)
    return records.select(
        "id_atleta",
        "ano",
        "rodada",
        total.alias("cum_points"),
        F.when(scored > 0, total / scored).alias("cum_mean"),
        F.count(F.lit(1)).over(upto).alias("rounds_so_far"),
    )


def rolling_five_round_average(records: DataFrame, window: int = 5) -> DataFrame:
    """Mean points over each player's last ``window`` played rounds of the season."""
    last = Window.partitionBy("id_atleta", "ano").orderBy("rodada").rowsBetween(-(window - 1), 0)
    return records.select("id_atleta", "ano", "rodada", exact_mean("pontos_num", last).alias("avg_last5"))


def points_rank_per_round(records: DataFrame) -> DataFrame:
    """Competition and dense rank of players by points within each season and round."""
    ranked = rank_by_value(records.select(*KEYS, "pontos_num"), ["ano", "rodada"], "pontos_num", True)
    return ranked.select("id_atleta", "ano", "rodada", "pontos_num", "rank", "dense_rank")


def top_scorers_per_season(totals: DataFrame, top: int = 10) -> DataFrame:
    """Per season, players whose goal total ranks within ``top`` (ties at the cut included)."""
    scorers = totals.where(F.col("gol") > 0).select("ano", "id_atleta", "gol")
    return rank_by_value(scorers, ["ano"], "gol", True, top).select("ano", "id_atleta", "gol", "rank")


def player_consistency(records: DataFrame, min_rounds: int = 5) -> DataFrame:
    """Mean, sample standard deviation and variation of round points per player-season."""
    stats = records.groupBy("id_atleta", "ano").agg(
        F.count("pontos_num").alias("n"),
        exact_mean("pontos_num").alias("mean"),
        F.stddev_samp("pontos_num").alias("stddev"),
    )
    return stats.where(F.col("n") >= min_rounds).select(
        "id_atleta", "ano", "n", "mean", "stddev",
        F.when(F.col("mean") != 0, F.col("stddev") / F.col("mean")).alias("cv"),
    )


def season_over_season_change(totals: DataFrame) -> DataFrame:
    """Season points against the player's previous season with data."""
    prev = Window.partitionBy("id_atleta").orderBy("ano")
    return totals.select(
        "id_atleta",
        "ano",
        "points",
        F.lag("ano").over(prev).alias("prev_ano"),
        F.lag("points").over(prev).alias("prev_points"),
    ).withColumn("delta", F.col("points") - F.col("prev_points"))


def first_last_round(records: DataFrame) -> DataFrame:
    """First and last round played per player-season, with the rounds missed in between."""
    span = records.groupBy("id_atleta", "ano").agg(
        F.min("rodada").alias("first_round"),
        F.max("rodada").alias("last_round"),
        F.count(F.lit(1)).alias("played"),
    )
    return span.withColumn(
        "missed", F.col("last_round").cast("long") - F.col("first_round") + 1 - F.col("played")
    )


def club_round_points(records: DataFrame) -> DataFrame:
    """Players, points and goals of each club per season and round."""
    return (
        records.where(F.col("id_clube").isNotNull())
        .groupBy("id_clube", "ano", "rodada")
        .agg(
            F.count(F.lit(1)).alias("players"),
            exact_sum("pontos_num").alias("points"),
            F.coalesce(F.sum("gol"), F.lit(0)).cast("long").alias("goals"),
        )
    )


def club_season_summary(records: DataFrame, clubs: DataFrame) -> DataFrame:
    """Players used, rounds, points and goals per club and season, with the club's name."""
    summary = (
        records.where(F.col("id_clube").isNotNull())
        .groupBy("id_clube", "ano")
        .agg(
            F.countDistinct("id_atleta").alias("players"),
            F.countDistinct("rodada").alias("rounds"),
            exact_sum("pontos_num").alias("points"),
            F.coalesce(F.sum("gol"), F.lit(0)).cast("long").alias("goals"),
        )
    )
    names = clubs.where(F.col("id_clube").isNotNull()).groupBy("id_clube").agg(F.min("clube").alias("clube"))
    return equi_join(summary, names, ["id_clube"], "left").select(
        "id_clube", "ano", "clube", "players", "rounds", "points", "goals"
    )


def discipline_by_club(records: DataFrame) -> DataFrame:
    """Fouls and cards per club and season, and cards per round played."""
    sums = (
        records.where(F.col("id_clube").isNotNull())
        .groupBy("id_clube", "ano")
        .agg(
            *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("falta_cometida", "cartao_amarelo", "cartao_vermelho")],
            F.countDistinct("rodada").alias("rounds"),
        )
    )
    return sums.select(
        "id_clube", "ano", "falta_cometida", "cartao_amarelo", "cartao_vermelho",
        ((F.col("cartao_amarelo") + F.col("cartao_vermelho")) / F.col("rounds")).alias("cards_per_round"),
    )


def goalkeeper_clean_sheets(records: DataFrame, rosters: DataFrame) -> DataFrame:
    """Clean sheets, saves and goals conceded by rostered goalkeepers per club and season."""
    keepers = (
        rosters.where((F.col("posicao") == schema.GOALKEEPER) & F.col("id_atleta").isNotNull())
        .select("id_atleta", "ano")
        .distinct()
    )
    stats = ["jogo_sem_sofrer_gol", "defesa_dificil", "defesa_penalti", "gol_sofrido"]
    return (
        equi_join(records.where(F.col("id_clube").isNotNull()), keepers, ["id_atleta", "ano"], "left_semi")
        .groupBy("id_clube", "ano")
        .agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in stats])
    )


def approx_points_quantiles(records: DataFrame, quantiles=(0.25, 0.5, 0.75), accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of round points per season (rank error at most 1/accuracy)."""
    qs = F.array(*[F.lit(q) for q in quantiles])
    per_season = (
        records.where(F.col("pontos_num").isNotNull())
        .groupBy("ano")
        .agg(F.percentile_approx("pontos_num", list(quantiles), accuracy).alias("values"))
    )
    return per_season.select("ano", F.posexplode("values").alias("i", "value")).select(
        "ano", qs[F.col("i")].alias("q"), "value"
    )


# Reference SQL (DuckDB) over the raw tables.

_RECORDS_CTE = f"""
s AS ({CLEAN_SCOUTS_SQL}),
rr AS (
  SELECT id_atleta, ano, rodada, min(id_clube) AS id_clube,
         max({sqltext.float_rule('pontos', 'DOUBLE')}) AS pontos_num,
         max(preco) AS preco, max(preco_variacao) AS preco_variacao, count(*) AS versions,
         {', '.join(f'max({c}) AS {c}' for c in COUNTERS)}
  FROM s WHERE id_atleta IS NOT NULL AND ano IS NOT NULL AND rodada IS NOT NULL
  GROUP BY id_atleta, ano, rodada)
"""

PLAYER_ROUND_POINTS_SQL = f"WITH {_RECORDS_CTE} SELECT * FROM rr"

ROUND_PARTICIPATION_SQL = f"""
WITH {_RECORDS_CTE}
SELECT ano, rodada, count(*) AS players, count(DISTINCT id_clube) AS clubs, count(pontos_num) AS with_points
FROM rr GROUP BY ano, rodada
"""

PRICE_CHANGE_LEADERS_SQL = f"""
WITH {_RECORDS_CTE},
ranked AS (
  SELECT ano, rodada, id_atleta, preco_variacao,
         CAST(rank() OVER (PARTITION BY ano, rodada ORDER BY preco_variacao DESC) AS INTEGER) AS rise,
         CAST(rank() OVER (PARTITION BY ano, rodada ORDER BY preco_variacao ASC) AS INTEGER) AS fall
  FROM rr WHERE preco_variacao IS NOT NULL)
SELECT ano, rodada, 'rise' AS direction, id_atleta, preco_variacao, rise AS rank FROM ranked WHERE rise <= 5
UNION ALL
SELECT ano, rodada, 'fall' AS direction, id_atleta, preco_variacao, fall AS rank FROM ranked WHERE fall <= 5
"""

POINTS_PER_PRICE_SQL = f"""
WITH {_RECORDS_CTE}
SELECT id_atleta, ano, CAST(sum(CAST(CAST(preco AS DOUBLE) AS DECIMAL(38,10))) AS DOUBLE) / count(preco) AS mean_price,
       CAST(sum(CAST(pontos_num AS DECIMAL(38,10))) AS DOUBLE) AS points,
       CAST(sum(CAST(pontos_num AS DECIMAL(38,10))) AS DOUBLE) / CAST(sum(CAST(CAST(preco AS DOUBLE) AS DECIMAL(38,10))) AS DOUBLE) AS value
FROM rr WHERE pontos_num IS NOT NULL AND preco IS NOT NULL AND preco > 0
GROUP BY id_atleta, ano
"""

LONGEST_SCORING_STREAK_SQL = f"""
WITH {_RECORDS_CTE},
runs AS (
  SELECT id_atleta, ano, rodada,
         rodada - row_number() OVER (PARTITION BY id_atleta, ano ORDER BY rodada) AS run
  FROM rr WHERE gol >= 1),
streaks AS (
  SELECT id_atleta, ano, CAST(count(*) AS INTEGER) AS length, min(rodada) AS start_round
  FROM runs GROUP BY id_atleta, ano, run)
SELECT id_atleta, ano, length, start_round FROM (
  SELECT *, row_number() OVER (PARTITION BY id_atleta, ano ORDER BY length DESC, start_round ASC) AS pick
  FROM streaks) WHERE pick = 1
"""

_TOTALS_CTE = f"""
{_RECORDS_CTE},
totals AS (
  SELECT id_atleta, ano, count(*) AS rounds, CAST(sum(CAST(pontos_num AS DECIMAL(38,10))) AS DOUBLE) AS points,
         CAST(sum(CAST(pontos_num AS DECIMAL(38,10))) AS DOUBLE) / nullif(count(pontos_num), 0) AS avg_points,
         {', '.join(f'CAST(coalesce(sum({c}), 0) AS BIGINT) AS {c}' for c in COUNTERS)}
  FROM rr GROUP BY id_atleta, ano)
"""

PLAYER_SEASON_TOTALS_SQL = f"WITH {_TOTALS_CTE} SELECT * FROM totals"

CUMULATIVE_POINTS_BY_ROUND_SQL = f"""
WITH {_RECORDS_CTE}
SELECT id_atleta, ano, rodada,
       coalesce(CAST(sum(CAST(pontos_num AS DECIMAL(38,10))) OVER w AS DOUBLE), 0.0) AS cum_points,
       coalesce(CAST(sum(CAST(pontos_num AS DECIMAL(38,10))) OVER w AS DOUBLE), 0.0) / nullif(count(pontos_num) OVER w, 0) AS cum_mean,
       count(*) OVER w AS rounds_so_far
FROM rr
WINDOW w AS (PARTITION BY id_atleta, ano ORDER BY rodada ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

ROLLING_FIVE_ROUND_AVERAGE_SQL = f"""
WITH {_RECORDS_CTE}
SELECT id_atleta, ano, rodada,
       CAST(sum(CAST(pontos_num AS DECIMAL(38,10))) OVER w AS DOUBLE) / nullif(count(pontos_num) OVER w, 0) AS avg_last5
FROM rr
WINDOW w AS (PARTITION BY id_atleta, ano ORDER BY rodada ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
"""

POINTS_RANK_PER_ROUND_SQL = f"""
WITH {_RECORDS_CTE}
SELECT id_atleta, ano, rodada, pontos_num,
       CAST(rank() OVER w AS INTEGER) AS rank, CAST(dense_rank() OVER w AS INTEGER) AS dense_rank
FROM rr WHERE pontos_num IS NOT NULL
WINDOW w AS (PARTITION BY ano, rodada ORDER BY pontos_num DESC)
"""

TOP_SCORERS_PER_SEASON_SQL = f"""
WITH {_TOTALS_CTE}
SELECT ano, id_atleta, gol, rank FROM (
  SELECT ano, id_atleta, gol, CAST(rank() OVER (PARTITION BY ano ORDER BY gol DESC) AS INTEGER) AS rank
  FROM totals WHERE gol > 0) WHERE rank <= 10
"""

PLAYER_CONSISTENCY_SQL = f"""
WITH {_RECORDS_CTE}
SELECT id_atleta, ano, n, mean, stddev, CASE WHEN mean <> 0 THEN stddev / mean END AS cv FROM (
  SELECT id_atleta, ano, count(pontos_num) AS n,
         CAST(sum(CAST(pontos_num AS DECIMAL(38,10))) AS DOUBLE) / nullif(count(pontos_num), 0) AS mean,
         stddev_samp(pontos_num) AS stddev
  FROM rr GROUP BY id_atleta, ano) WHERE n >= 5
"""

SEASON_OVER_SEASON_CHANGE_SQL = f"""
WITH {_TOTALS_CTE}
SELECT id_atleta, ano, points, prev_ano, prev_points, points - prev_points AS delta FROM (
  SELECT id_atleta, ano, points,
         lag(ano) OVER (PARTITION BY id_atleta ORDER BY ano) AS prev_ano,
         lag(points) OVER (PARTITION BY id_atleta ORDER BY ano) AS prev_points
  FROM totals)
"""

FIRST_LAST_ROUND_SQL = f"""
WITH {_RECORDS_CTE}
SELECT id_atleta, ano, min(rodada) AS first_round, max(rodada) AS last_round, count(*) AS played,
       CAST(max(rodada) - min(rodada) + 1 - count(*) AS BIGINT) AS missed
FROM rr GROUP BY id_atleta, ano
"""

CLUB_ROUND_POINTS_SQL = f"""
WITH {_RECORDS_CTE}
SELECT id_clube, ano, rodada, count(*) AS players, CAST(sum(CAST(pontos_num AS DECIMAL(38,10))) AS DOUBLE) AS points,
       CAST(coalesce(sum(gol), 0) AS BIGINT) AS goals
FROM rr WHERE id_clube IS NOT NULL GROUP BY id_clube, ano, rodada
"""

CLUB_SEASON_SUMMARY_SQL = f"""
WITH {_RECORDS_CTE}, c AS ({CLEAN_CLUBS_SQL}),
names AS (SELECT id_clube, min(clube) AS clube FROM c WHERE id_clube IS NOT NULL GROUP BY id_clube)
SELECT x.id_clube, x.ano, names.clube, x.players, x.rounds, x.points, x.goals FROM (
  SELECT id_clube, ano, count(DISTINCT id_atleta) AS players, count(DISTINCT rodada) AS rounds,
         CAST(sum(CAST(pontos_num AS DECIMAL(38,10))) AS DOUBLE) AS points, CAST(coalesce(sum(gol), 0) AS BIGINT) AS goals
  FROM rr WHERE id_clube IS NOT NULL GROUP BY id_clube, ano) x
LEFT JOIN names ON names.id_clube = x.id_clube
"""

DISCIPLINE_BY_CLUB_SQL = f"""
WITH {_RECORDS_CTE}
SELECT id_clube, ano, falta_cometida, cartao_amarelo, cartao_vermelho,
       (cartao_amarelo + cartao_vermelho) / rounds AS cards_per_round FROM (
  SELECT id_clube, ano,
         CAST(coalesce(sum(falta_cometida), 0) AS BIGINT) AS falta_cometida,
         CAST(coalesce(sum(cartao_amarelo), 0) AS BIGINT) AS cartao_amarelo,
         CAST(coalesce(sum(cartao_vermelho), 0) AS BIGINT) AS cartao_vermelho,
         count(DISTINCT rodada) AS rounds
  FROM rr WHERE id_clube IS NOT NULL GROUP BY id_clube, ano)
"""

GOALKEEPER_CLEAN_SHEETS_SQL = f"""
WITH {_RECORDS_CTE}, r AS ({CLEAN_ROSTERS_SQL}),
keepers AS (SELECT DISTINCT id_atleta, ano FROM r WHERE posicao = 'Goleiro' AND id_atleta IS NOT NULL)
SELECT id_clube, ano,
       CAST(coalesce(sum(jogo_sem_sofrer_gol), 0) AS BIGINT) AS jogo_sem_sofrer_gol,
       CAST(coalesce(sum(defesa_dificil), 0) AS BIGINT) AS defesa_dificil,
       CAST(coalesce(sum(defesa_penalti), 0) AS BIGINT) AS defesa_penalti,
       CAST(coalesce(sum(gol_sofrido), 0) AS BIGINT) AS gol_sofrido
FROM rr WHERE id_clube IS NOT NULL AND (id_atleta, ano) IN (SELECT id_atleta, ano FROM keepers)
GROUP BY id_clube, ano
"""


def club_form_table(records: DataFrame, window: int = 5) -> DataFrame:
    """Club points and goals per round with their sums over the club's last ``window`` rounds played."""
    per_round = club_round_points(records)
    last = Window.partitionBy("id_clube", "ano").orderBy("rodada").rowsBetween(-(window - 1), 0)
    return per_round.select(
        "id_clube",
        "ano",
        "rodada",
        "points",
        "goals",
        exact_sum("points", last).alias("form_points"),
        F.sum("goals").over(last).alias("form_goals"),
    )


def player_value_trend(records: DataFrame) -> DataFrame:
    """Each player's price by round with the change since the previous round played and the running change."""
    order = Window.partitionBy("id_atleta", "ano").orderBy("rodada")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    return records.select(
        "id_atleta",
        "ano",
        "rodada",
        "preco",
        (F.col("preco").cast("double") - F.lag(F.col("preco").cast("double")).over(order)).alias("price_delta"),
        exact_sum("preco_variacao", upto).alias("cum_variation"),
    )


CLUB_FORM_TABLE_SQL = f"""
WITH c AS ({CLUB_ROUND_POINTS_SQL})
SELECT id_clube, ano, rodada, points, goals,
       CAST(sum(CAST(points AS DECIMAL(38,10))) OVER w AS DOUBLE) AS form_points,
       CAST(sum(goals) OVER w AS BIGINT) AS form_goals
FROM c WINDOW w AS (PARTITION BY id_clube, ano ORDER BY rodada ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
"""

PLAYER_VALUE_TREND_SQL = f"""
WITH {_RECORDS_CTE}
SELECT id_atleta, ano, rodada, preco,
       CAST(preco AS DOUBLE) - lag(CAST(preco AS DOUBLE)) OVER (PARTITION BY id_atleta, ano ORDER BY rodada) AS price_delta,
       CAST(sum(CAST(CAST(preco_variacao AS DOUBLE) AS DECIMAL(38,10)))
            OVER (PARTITION BY id_atleta, ano ORDER BY rodada ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS cum_variation
FROM rr
"""
