"""Roster history: how players' positions, nicknames and clubs change by season.

All jobs start from the clean roster. Per-player windows only ever span the
player's roster seasons, and per-season name or position sets only hold the
distinct values of one player in one season.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from varzea import schema
from varzea.functions import fold_name
from varzea.operators import equi_join
from varzea.plans.cleaning import CLEAN_ROSTERS_SQL


_NULL_NAME = "\u0000"


def _known_players(rosters: DataFrame) -> DataFrame:
    return rosters.where(F.col("id_atleta").isNotNull())


def position_club_matrix(rosters: DataFrame) -> DataFrame:
    """Distinct rostered players per season and club, one column per position.

    A club whose rows all lack a player id has zeros.
    """
    labels = list(schema.POSITION_BY_CODE.values())
    # One distinct pass, then conditional counts: several count-distinct
    # aggregates would copy every row once per aggregate.
    base = (
        rosters.where(F.col("id_clube").isNotNull())
        .select("ano", "id_clube", "posicao", "id_atleta")
        .distinct()
    )
    counts = [F.count(F.when(F.col("posicao") == label, F.col("id_atleta"))).alias(label.lower()) for label in labels]
    unknown = F.count(F.when(F.col("posicao").isNull(), F.col("id_atleta"))).alias("unknown")
    return base.groupBy("ano", "id_clube").agg(*counts, unknown)


def player_nickname_history(rosters: DataFrame) -> DataFrame:
    """Each player's nickname sets as validity ranges of consecutive seasons."""
    # A NULL nickname is a value of the set: it is carried as a marker that no name can hold.
    per_season = _known_players(rosters).groupBy("id_atleta", "ano").agg(
        F.array_sort(F.collect_set(F.coalesce(F.col("atleta"), F.lit(_NULL_NAME)))).alias("names")
    )
    by_season = Window.partitionBy("id_atleta").orderBy("ano")
    marked = per_season.select(
        "id_atleta",
        "ano",
        "names",
        F.when(
            (F.lag("ano").over(by_season) == F.col("ano") - 1) & (F.lag("names").over(by_season) == F.col("names")),
            0,
        )
        .otherwise(1)
        .alias("starts"),
        F.max("ano").over(Window.partitionBy("id_atleta")).alias("last_season"),
    )
    runs = marked.withColumn("run", F.sum("starts").over(by_season.rowsBetween(Window.unboundedPreceding, 0)))
    ranges = runs.groupBy("id_atleta", "run").agg(
        F.min("ano").alias("valid_from"),
        F.max("ano").alias("valid_to"),
        F.first("names").alias("names"),
        F.first("last_season").alias("last_season"),
    )
    return ranges.select(
        "id_atleta",
        F.explode("names").alias("name"),
        "valid_from",
        "valid_to",
        (F.col("valid_to") == F.col("last_season")).alias("is_current"),
    ).select(
        "id_atleta",
        F.when(F.col("name") != _NULL_NAME, F.col("name")).alias("atleta"),
        "valid_from",
        "valid_to",
        "is_current",
    )


def player_position_history(rosters: DataFrame) -> DataFrame:
    """Per season positions of players who held two or more positions overall."""
    known = _known_players(rosters)
    movers = (
        known.groupBy("id_atleta")
        .agg(F.countDistinct("posicao").alias("n"))
        .where(F.col("n") >= 2)
        .select("id_atleta")
    )
    per_season = known.groupBy("id_atleta", "ano").agg(F.array_sort(F.collect_set("posicao")).alias("positions"))
    return equi_join(per_season, movers, ["id_atleta"], "left_semi")


def _player_clubs(rosters: DataFrame) -> DataFrame:
    return (
        rosters.where(F.col("id_atleta").isNotNull() & F.col("id_clube").isNotNull())
        .select("id_atleta", "ano", "id_clube")
        .distinct()
    )


def player_club_moves(rosters: DataFrame) -> DataFrame:
    """(from club, to club) pairs of players whose club set changed from one season to the next."""
    clubs = _player_clubs(rosters)
    previous = clubs.select("id_atleta", (F.col("ano") + 1).alias("ano"), "id_clube")
    seasons = clubs.select("id_atleta", "ano").distinct()
    # Clubs a player left (held last season, not this one) and joined (the reverse),
    # only for players rostered in both seasons.
    left = equi_join(
        equi_join(previous, clubs, ["id_atleta", "ano", "id_clube"], "left_anti"), seasons, ["id_atleta", "ano"], "left_semi"
    )
    joined = equi_join(
        equi_join(clubs, previous, ["id_atleta", "ano", "id_clube"], "left_anti"),
        seasons.select("id_atleta", (F.col("ano") + 1).alias("ano")),
        ["id_atleta", "ano"],
        "left_semi",
    )
    return left.withColumnRenamed("id_clube", "from_clube").join(
        joined.withColumnRenamed("id_clube", "to_clube"), ["id_atleta", "ano"]
    ).select("id_atleta", "ano", "from_clube", "to_clube")


def club_transfer_flows(moves: DataFrame) -> DataFrame:
    """Distinct players moving between each pair of clubs per season."""
    return moves.groupBy("ano", "from_clube", "to_clube").agg(F.countDistinct("id_atleta").alias("players"))


def roster_season_diff(rosters: DataFrame, seasons: list[int] | None = None) -> DataFrame:
    """Players who joined, left or stayed between consecutive roster seasons."""
    years = sorted(seasons or schema.ROSTER_TABLES)
    later = years[1:]
    present = _known_players(rosters).select("id_atleta", "ano").distinct()
    now = present.where(F.col("ano").isin(later)).withColumn("now", F.lit(True))
    before = present.where(F.col("ano").isin(years[:-1])).select(
        "id_atleta", (F.col("ano") + 1).alias("ano"), F.lit(True).alias("before")
    )
    both = now.join(before, ["id_atleta", "ano"], "full_outer")
    return both.select(
        "ano",
        "id_atleta",
        F.when(F.col("now") & F.col("before"), "stayed").when(F.col("now"), "joined").otherwise("left").alias("status"),
    )


def players_all_roster_seasons(rosters: DataFrame, seasons: list[int] | None = None) -> DataFrame:
    """Players rostered in every season, with the number of distinct clubs they had."""
    years = sorted(seasons or schema.ROSTER_TABLES)
    per_player = (
        _known_players(rosters)
        .where(F.col("ano").isin(years))
        .groupBy("id_atleta")
        .agg(F.countDistinct("ano").alias("seasons"), F.countDistinct("id_clube").alias("clubs"))
    )
    return per_player.where(F.col("seasons") == len(years)).select("id_atleta", "clubs")


def name_variant_groups(rosters: DataFrame) -> DataFrame:
    """Nicknames of one player that differ only in case, accents, Unicode form or spacing."""
    named = (
        rosters.where(F.col("id_atleta").isNotNull() & F.col("atleta").isNotNull())
        .select("id_atleta", "atleta")
        .distinct()
        .withColumn("folded", fold_name("atleta"))
    )
    groups = named.groupBy("id_atleta", "folded").agg(F.array_sort(F.collect_set("atleta")).alias("variants"))
    return groups.where(F.size("variants") >= 2)


POSITION_CLUB_MATRIX_SQL = f"""
WITH r AS ({CLEAN_ROSTERS_SQL})
SELECT ano, id_clube,
       {', '.join(f"count(DISTINCT CASE WHEN posicao = '{label}' THEN id_atleta END) AS {label.lower()}" for label in schema.POSITION_BY_CODE.values())},
       count(DISTINCT CASE WHEN posicao IS NULL THEN id_atleta END) AS unknown
FROM r WHERE id_clube IS NOT NULL
GROUP BY ano, id_clube
"""

PLAYER_POSITION_HISTORY_SQL = f"""
WITH r AS ({CLEAN_ROSTERS_SQL}),
movers AS (SELECT id_atleta FROM r WHERE id_atleta IS NOT NULL GROUP BY id_atleta HAVING count(DISTINCT posicao) >= 2)
SELECT id_atleta, ano, list_sort(list_distinct(list(posicao) FILTER (WHERE posicao IS NOT NULL))) AS positions
FROM r WHERE id_atleta IN (SELECT id_atleta FROM movers)
GROUP BY id_atleta, ano
"""

_PLAYER_CLUBS_CTE = f"""
r AS ({CLEAN_ROSTERS_SQL}),
pc AS (SELECT DISTINCT id_atleta, ano, id_clube FROM r WHERE id_atleta IS NOT NULL AND id_clube IS NOT NULL)
"""

PLAYER_CLUB_MOVES_SQL = f"""
WITH {_PLAYER_CLUBS_CTE}
SELECT DISTINCT a.id_atleta, b.ano, a.id_clube AS from_clube, b.id_clube AS to_clube
FROM pc a JOIN pc b ON a.id_atleta = b.id_atleta AND b.ano = a.ano + 1
WHERE NOT EXISTS (SELECT 1 FROM pc x WHERE x.id_atleta = a.id_atleta AND x.ano = b.ano AND x.id_clube = a.id_clube)
  AND NOT EXISTS (SELECT 1 FROM pc y WHERE y.id_atleta = a.id_atleta AND y.ano = a.ano AND y.id_clube = b.id_clube)
"""

CLUB_TRANSFER_FLOWS_SQL = f"""
SELECT ano, from_clube, to_clube, count(DISTINCT id_atleta) AS players
FROM ({PLAYER_CLUB_MOVES_SQL}) GROUP BY ano, from_clube, to_clube
"""

ROSTER_SEASON_DIFF_SQL = f"""
WITH r AS ({CLEAN_ROSTERS_SQL}),
p AS (SELECT DISTINCT id_atleta, ano FROM r WHERE id_atleta IS NOT NULL)
SELECT coalesce(cur.ano, prev.ano + 1) AS ano, coalesce(cur.id_atleta, prev.id_atleta) AS id_atleta,
       CASE WHEN cur.id_atleta IS NOT NULL AND prev.id_atleta IS NOT NULL THEN 'stayed'
            WHEN cur.id_atleta IS NOT NULL THEN 'joined' ELSE 'left' END AS status
FROM (SELECT * FROM p WHERE ano IN (2015, 2016, 2017)) cur
FULL OUTER JOIN (SELECT * FROM p WHERE ano IN (2014, 2015, 2016)) prev
  ON cur.id_atleta = prev.id_atleta AND cur.ano = prev.ano + 1
"""

PLAYERS_ALL_ROSTER_SEASONS_SQL = f"""
WITH r AS ({CLEAN_ROSTERS_SQL})
SELECT id_atleta, count(DISTINCT id_clube) AS clubs
FROM r WHERE id_atleta IS NOT NULL AND ano IN (2014, 2015, 2016, 2017)
GROUP BY id_atleta HAVING count(DISTINCT ano) = 4
"""

PLAYER_NICKNAME_HISTORY_SQL = f"""
WITH r AS ({CLEAN_ROSTERS_SQL}),
s AS (SELECT id_atleta, ano, list_sort(list_distinct(list(coalesce(atleta, chr(0))))) AS names
      FROM r WHERE id_atleta IS NOT NULL GROUP BY id_atleta, ano),
m AS (SELECT *, CASE WHEN lag(ano) OVER w = ano - 1 AND lag(names) OVER w = names THEN 0 ELSE 1 END AS starts,
             max(ano) OVER (PARTITION BY id_atleta) AS last_season
      FROM s WINDOW w AS (PARTITION BY id_atleta ORDER BY ano)),
runs AS (SELECT *, sum(starts) OVER (PARTITION BY id_atleta ORDER BY ano) AS run FROM m),
ranges AS (SELECT id_atleta, run, min(ano) AS valid_from, max(ano) AS valid_to, any_value(names) AS names,
                  any_value(last_season) AS last_season FROM runs GROUP BY id_atleta, run)
SELECT id_atleta, nullif(unnest(names), chr(0)) AS atleta, valid_from, valid_to, valid_to = last_season AS is_current
FROM ranges
"""
