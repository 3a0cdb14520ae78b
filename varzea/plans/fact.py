"""The player-round fact and the joins it is made of.

The fact joins clean scouts to club names by club id and to roster positions
and nicknames by player id. The roster matches ignore the season on purpose:
a player with several roster positions or nicknames gets one fact row per
(distinct position x distinct nickname), from any season, so sums over the
fact overcount. ``season_correct_fact`` is the variant that matches seasons.

Rather than joining first and deduplicating the fan-out afterwards, every
input is deduplicated on the columns it contributes and then joined; since
each input is a set and every input column reaches the output, the result is
already distinct and equal to join-then-distinct, with far fewer rows in
flight. Joins go through :func:`varzea.operators.equi_join`, which broadcasts
a side only after counting it and salts hot player ids otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varzea import schema
from varzea.operators import equi_join, has_at_most
from varzea.operators.joins import DEFAULT_BROADCAST_ROWS as BROADCAST_ROWS
from varzea.plans import cleaning
from varzea.plans.cleaning import CLEAN_CLUBS_SQL, CLEAN_ROSTERS_SQL, CLEAN_SCOUTS_SQL


def _fact_scouts(scouts_raw: DataFrame) -> DataFrame:
    """Distinct clean scout rows projected to the columns the fact keeps."""
    return cleaning.parse_scouts(scouts_raw, schema.FACT_SCOUT_COLUMNS).distinct()


def _roster_pairs(rosters: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, every (distinct position x distinct nickname) pair of the roster."""
    known = rosters.where(F.col("id_atleta").isNotNull())
    positions = known.select(*keys, "posicao").distinct()
    names = known.select(*keys, "atleta").distinct()
    return positions.join(names, keys, "inner")


def build_fact(scouts_raw: DataFrame, clubs: DataFrame, rosters: DataFrame) -> DataFrame:
    """Player-round fact (29 columns, distinct rows), seasons not matched."""
    return _join_fact(_fact_scouts(scouts_raw), clubs, rosters)


def fact_from_clean(clean_scouts: DataFrame, clubs: DataFrame, rosters: DataFrame) -> DataFrame:
    """The same fact built from already cleaned scouts (when they are computed anyway)."""
    return _join_fact(clean_scouts.select(*schema.FACT_SCOUT_COLUMNS).distinct(), clubs, rosters)


def _join_fact(scouts: DataFrame, clubs: DataFrame, rosters: DataFrame) -> DataFrame:
    with_club = equi_join(scouts, clubs, ["id_clube"])
    pairs = _roster_pairs(rosters, ["id_atleta"])
    return equi_join(with_club, pairs, ["id_atleta"]).select(*schema.FACT_COLUMNS)


def build_season_correct_fact(scouts_raw: DataFrame, clubs: DataFrame, rosters: DataFrame) -> DataFrame:
    """Player-round fact whose roster position and nickname come from the scout's own season."""
    with_club = equi_join(_fact_scouts(scouts_raw), clubs, ["id_clube"])
    pairs = _roster_pairs(rosters.where(F.col("ano").isNotNull()), ["id_atleta", "ano"])
    return equi_join(with_club, pairs, ["id_atleta", "ano"]).select(*schema.FACT_COLUMNS)


def overcount_rows(fact_df: DataFrame, rosters: DataFrame) -> DataFrame:
    """Fact rows that exist only because roster seasons are not matched (each once).

    A fact row is also a season-correct row exactly when the player has a roster
    row of the scout's season with that position and one with that nickname
    (NULLs equal). Flagging rows with two joins against those small per-season
    sets replaces building the second fact and a set difference on all 29
    columns.
    """
    known = rosters.where(F.col("id_atleta").isNotNull())
    positions = known.select(
        F.col("id_atleta").alias("__pid"), F.col("ano").alias("__pano"), F.col("posicao").alias("__pos")
    ).distinct()
    names = known.select(
        F.col("id_atleta").alias("__nid"), F.col("ano").alias("__nano"), F.col("atleta").alias("__name")
    ).distinct()
    positions = F.broadcast(positions) if has_at_most(positions, BROADCAST_ROWS) else positions
    names = F.broadcast(names) if has_at_most(names, BROADCAST_ROWS) else names
    with_position = fact_df.join(
        positions,
        (F.col("id_atleta") == F.col("__pid")) & (F.col("ano") == F.col("__pano")) & F.col("posicao").eqNullSafe(F.col("__pos")),
        "left",
    )
    flagged = with_position.join(
        names,
        (F.col("id_atleta") == F.col("__nid")) & (F.col("ano") == F.col("__nano")) & F.col("atleta").eqNullSafe(F.col("__name")),
        "left",
    )
    return flagged.where(F.col("__pid").isNull() | F.col("__nid").isNull()).select(*schema.FACT_COLUMNS)


def join_club_name(scouts: DataFrame, clubs: DataFrame) -> DataFrame:
    """Clean scouts with their club name; unknown or NULL club ids drop out."""
    return equi_join(scouts, clubs, ["id_clube"]).select(*schema.SCOUT_COLUMNS, "clube")


def join_roster_position(with_club: DataFrame, rosters: DataFrame) -> DataFrame:
    """Scout position replaced by every roster position of the player, any season, repeats kept."""
    positions = rosters.select("id_atleta", "posicao")
    columns = [*schema.SCOUT_COLUMNS, "clube"]
    return equi_join(with_club.drop("posicao"), positions, ["id_atleta"]).select(*columns)


def player_names(rosters: DataFrame) -> DataFrame:
    """Roster narrowed to (id_atleta, atleta), one row per roster row."""
    return rosters.select("id_atleta", "atleta")


def join_player_name(with_position: DataFrame, names: DataFrame) -> DataFrame:
    """Left join of nicknames by player id; unmatched rows stay once with a NULL name."""
    columns = [*schema.SCOUT_COLUMNS, "clube", "atleta"]
    return equi_join(with_position, names, ["id_atleta"], "left").select(*columns)


def _roster_sizes(rosters: DataFrame) -> DataFrame:
    """k = number of roster rows per player id."""
    return (
        rosters.where(F.col("id_atleta").isNotNull())
        .groupBy("id_atleta")
        .agg(F.count(F.lit(1)).alias("k"))
    )


def fanout_by_season(scouts: DataFrame, clubs: DataFrame, rosters: DataFrame) -> DataFrame:
    """Rows the undeduplicated fact join would produce per season, without producing them.

    Each scout row matched to a club yields k x k rows (k roster rows of its
    player, once for the position and once for the nickname join).
    """
    per_player = (
        equi_join(scouts.select("id_atleta", "id_clube", "ano"), clubs.select("id_clube"), ["id_clube"])
        .groupBy("id_atleta", "ano")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    joined = equi_join(per_player, _roster_sizes(rosters), ["id_atleta"], "left")
    k = F.coalesce(F.col("k"), F.lit(0)).cast("long")
    return joined.groupBy("ano").agg(F.sum(F.col("n") * k * k).cast("long").alias("rows"))


FACT_SELECT = ", ".join(
    {
        "atleta": "rn.atleta",
        "clube": "c.clube",
        "posicao": "rp.posicao",
    }.get(c, f"s.{c}")
    for c in schema.FACT_COLUMNS
)

PLAYER_ROUND_FACT_SQL = f"""
WITH s AS ({CLEAN_SCOUTS_SQL}), c AS ({CLEAN_CLUBS_SQL}), r AS ({CLEAN_ROSTERS_SQL})
SELECT DISTINCT {FACT_SELECT}
FROM s JOIN c ON s.id_clube = c.id_clube
       JOIN r rp ON rp.id_atleta = s.id_atleta
       LEFT JOIN r rn ON rn.id_atleta = s.id_atleta
"""

SEASON_CORRECT_FACT_SQL = f"""
WITH s AS ({CLEAN_SCOUTS_SQL}), c AS ({CLEAN_CLUBS_SQL}), r AS ({CLEAN_ROSTERS_SQL})
SELECT DISTINCT {FACT_SELECT}
FROM s JOIN c ON s.id_clube = c.id_clube
       JOIN r rp ON rp.id_atleta = s.id_atleta AND rp.ano = s.ano
       JOIN r rn ON rn.id_atleta = s.id_atleta AND rn.ano = s.ano
"""

FACT_OVERCOUNT_ROWS_SQL = f"""
({PLAYER_ROUND_FACT_SQL}) EXCEPT ({SEASON_CORRECT_FACT_SQL})
"""

_SCOUT_LIST = ", ".join(f"s.{c}" for c in schema.SCOUT_COLUMNS)

JOIN_CLUB_NAME_SQL = f"""
WITH s AS ({CLEAN_SCOUTS_SQL}), c AS ({CLEAN_CLUBS_SQL})
SELECT {_SCOUT_LIST}, c.clube FROM s JOIN c ON s.id_clube = c.id_clube
"""

JOIN_ROSTER_POSITION_SQL = f"""
WITH j AS ({JOIN_CLUB_NAME_SQL}), r AS ({CLEAN_ROSTERS_SQL})
SELECT {', '.join('r.posicao' if c == 'posicao' else f'j.{c}' for c in schema.SCOUT_COLUMNS)}, j.clube
FROM j JOIN r ON j.id_atleta = r.id_atleta
"""

JOIN_PLAYER_NAME_SQL = f"""
WITH p AS ({JOIN_ROSTER_POSITION_SQL}), r AS ({CLEAN_ROSTERS_SQL})
SELECT {', '.join(f'p.{c}' for c in schema.SCOUT_COLUMNS)}, p.clube, r.atleta
FROM p LEFT JOIN r ON p.id_atleta = r.id_atleta
"""

PLAYER_NAME_LOOKUP_SQL = f"""
SELECT id_atleta, atleta FROM ({CLEAN_ROSTERS_SQL})
"""

FACT_FANOUT_COUNT_SQL = f"""
WITH s AS ({CLEAN_SCOUTS_SQL}), c AS ({CLEAN_CLUBS_SQL}), r AS ({CLEAN_ROSTERS_SQL}),
     k AS (SELECT id_atleta, count(*) AS k FROM r WHERE id_atleta IS NOT NULL GROUP BY id_atleta)
SELECT s.ano, CAST(sum(coalesce(k.k, 0) * coalesce(k.k, 0)) AS BIGINT) AS rows
FROM s JOIN c ON s.id_clube = c.id_clube LEFT JOIN k ON k.id_atleta = s.id_atleta
GROUP BY s.ano
"""


# Grouping levels of the rollup, by grouping id over (ano, id_clube, posicao).
ROLLUP_LEVELS = {0: "position", 1: "club", 3: "season", 7: "total"}


def season_club_position_rollup(season_correct: DataFrame) -> DataFrame:
    """Rows, goals and points with subtotals by season, club and roster position.

    One ROLLUP aggregation (partially aggregated before its shuffle) gives the
    (ano, id_clube, posicao), (ano, id_clube), (ano) and grand-total levels;
    NULL data values stay groups of their own, told apart by the grouping id.
    """
    from varzea.functions import exact_sum, to_float

    rolled = season_correct.rollup("ano", "id_clube", "posicao").agg(
        F.grouping_id("ano", "id_clube", "posicao").alias("__level"),
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("gol"), F.lit(0)).cast("long").alias("goals"),
        exact_sum(to_float("pontos", "double")).alias("points"),
    )
    level = F.when(F.col("__level") == 0, ROLLUP_LEVELS[0])
    for gid in (1, 3, 7):
        level = level.when(F.col("__level") == gid, ROLLUP_LEVELS[gid])
    return rolled.select(level.alias("level"), "ano", "id_clube", "posicao", "rows", "goals", "points")


def _rollup_sql() -> str:
    from varzea.plans import sqltext

    levels = " ".join(f"WHEN {gid} THEN '{name}'" for gid, name in ROLLUP_LEVELS.items())
    return f"""
SELECT CASE grouping_id(ano, id_clube, posicao) {levels} END AS level, ano, id_clube, posicao,
       count(*) AS rows, CAST(coalesce(sum(gol), 0) AS BIGINT) AS goals,
       CAST(sum(CAST({sqltext.float_rule('pontos', 'DOUBLE')} AS DECIMAL(38,10))) AS DOUBLE) AS points
FROM ({SEASON_CORRECT_FACT_SQL})
GROUP BY ROLLUP (ano, id_clube, posicao)
"""


SEASON_CLUB_POSITION_ROLLUP_SQL = _rollup_sql()
