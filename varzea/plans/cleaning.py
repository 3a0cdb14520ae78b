"""Cleaning jobs: raw text exports to typed, decoded, deduplicated tables.

Every job checks the raw headers it needs first, reads each needed raw column
once in a single projection (lenient integer and float text rules, exact
position decoding) and removes whole-row duplicates, NULLs compared equal.
Columns that are not needed never leave the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from varzea import schema
from varzea.functions import decode, override_by_text, to_float, to_int
from varzea.operators import union_all_by_name
from varzea.plans import sqltext
from varzea.sources import require_headers


def scout_columns(columns: list[str] | None = None) -> list[Column]:
    """Clean scout expressions over raw scout columns, in clean column order."""
    wanted = set(columns or schema.SCOUT_COLUMNS)
    out = []
    for raw, clean in schema.SCOUT_RENAMES.items():
        if clean not in wanted:
            continue
        if clean in schema.SCOUT_INT_COLUMNS:
            out.append(to_int(raw).alias(clean))
        elif clean in schema.SCOUT_FLOAT_COLUMNS:
            out.append(to_float(raw).alias(clean))
        elif clean == "posicao":
            out.append(decode(raw, schema.POSITION_BY_ABBREV).alias(clean))
        else:
            out.append(F.col(raw).alias(clean))
    return out


def parse_scouts(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Raw scouts typed and decoded, duplicates kept (after the header check)."""
    require_headers(raw, schema.SCOUTS_TABLE, schema.SCOUT_REQUIRED)
    return raw.select(*scout_columns(columns))


def clean_scouts(raw: DataFrame) -> DataFrame:
    """Typed, decoded, distinct per-round player statistics (28 columns).

    Rows that differ only in ignored raw columns or in number spelling
    (``1`` vs ``1.0``) collapse; ``Jogos`` and ``pontos`` keep their raw text.
    """
    return parse_scouts(raw).distinct()


def club_name(raw_id: str = schema.CLUB_ID_RAW) -> Column:
    """Display name with the fixed overrides, matched on the raw id text."""
    return override_by_text(raw_id, schema.CLUB_NAME_RAW, schema.CLUB_NAME_OVERRIDES)


def clubs_before_cast(raw: DataFrame) -> DataFrame:
    """Distinct (overridden name, raw id text) pairs, before the id is parsed."""
    require_headers(raw, schema.CLUBS_TABLE, schema.CLUB_REQUIRED)
    return raw.select(club_name().alias("clube"), F.col(schema.CLUB_ID_RAW).alias("id_text")).distinct()


def clean_clubs(raw: DataFrame) -> DataFrame:
    """Distinct (clube, id_clube) pairs.

    The overrides compare the raw id text, so ``'0293'`` keeps its own name and
    one id may end up with several names.
    """
    require_headers(raw, schema.CLUBS_TABLE, schema.CLUB_REQUIRED)
    return raw.select(club_name().alias("clube"), to_int(schema.CLUB_ID_RAW).alias("id_clube")).distinct()


def roster_season(raw: DataFrame, year: int) -> DataFrame:
    """One yearly roster typed and tagged with its season (duplicates kept)."""
    id_header = schema.ROSTER_ID_HEADER.get(year, "ID")
    table = schema.ROSTER_TABLES.get(year, f"roster {year}")
    require_headers(raw, table, [id_header, *schema.ROSTER_OTHER_HEADERS])
    return raw.select(
        to_int(id_header).alias("id_atleta"),
        F.col("Apelido").alias("atleta"),
        to_int("ClubeID").alias("id_clube"),
        F.col("PosicaoID").alias("id_posicao"),
        F.lit(year).cast("int").alias("ano"),
        decode("PosicaoID", schema.POSITION_BY_CODE).alias("posicao"),
    )


def parse_rosters(rosters: dict[int, DataFrame]) -> DataFrame:
    """All yearly rosters typed and combined by column name (duplicates kept)."""
    return union_all_by_name([roster_season(df, year) for year, df in sorted(rosters.items())])


def clean_rosters(rosters: dict[int, DataFrame]) -> DataFrame:
    """One distinct roster row per player, season, nickname, club and position code."""
    return parse_rosters(rosters).distinct()


CLEAN_SCOUTS_SQL = f"""
SELECT DISTINCT {sqltext.clean_scout_select()}
FROM scouts_brutos
"""

CLEAN_CLUBS_SQL = f"""
SELECT DISTINCT {sqltext.club_name_override()} AS clube, {sqltext.int_rule('id')} AS id_clube
FROM times_ids
"""

CLEAN_ROSTERS_SQL = f"""
SELECT DISTINCT * FROM (
{sqltext.roster_union()}
)
"""

CURATED_CLUBS_SQL = f"""
SELECT DISTINCT clube,
       CASE {' '.join(f'WHEN id_clube = {k} THEN {v}' for k, v in schema.CURATED_CLUB_IDS.items())}
            ELSE id_clube END AS id_clube
FROM ({CLEAN_CLUBS_SQL})
"""


def curated_clubs(clubs: DataFrame) -> DataFrame:
    """Clean clubs with the hand-kept id corrections; rows made equal appear once.

    This list is a separate output: the fact keeps joining the uncorrected ids.
    """
    from varzea.functions import remap_values

    return clubs.select("clube", remap_values("id_clube", schema.CURATED_CLUB_IDS).alias("id_clube")).distinct()


def latest_scout_versions(raw: DataFrame) -> DataFrame:
    """Clean form of the most recently exported raw rows of each player-round.

    The export date is (ano, mes, dia) with NULL parts oldest; within one
    player-round the season is fixed, so (mes, dia) decide. The newest date per
    key comes from a partially aggregated group-by and is joined back, so a
    player-round with very many raw rows is never gathered into one task.
    Several rows remain when the newest date ties.
    """
    from varzea.operators import equi_join

    require_headers(raw, schema.SCOUTS_TABLE, [*schema.SCOUT_REQUIRED, "mes", "dia"])
    oldest = F.lit(-(2**40)).cast("long")
    dated = raw.select(
        *scout_columns(),
        F.coalesce(to_int("mes").cast("long"), oldest).alias("__mes"),
        F.coalesce(to_int("dia").cast("long"), oldest).alias("__dia"),
    ).where(F.col("id_atleta").isNotNull() & F.col("ano").isNotNull() & F.col("rodada").isNotNull())
    keys = ["id_atleta", "ano", "rodada"]
    newest = dated.groupBy(*keys).agg(F.max(F.struct("__mes", "__dia")).alias("__newest")).select(
        *keys, F.col("__newest.__mes").alias("__mes"), F.col("__newest.__dia").alias("__dia")
    )
    return equi_join(dated, newest, [*keys, "__mes", "__dia"], "left_semi", max_broadcast_rows=0).select(*schema.SCOUT_COLUMNS).distinct()


LATEST_SCOUT_PER_ROUND_SQL = f"""
WITH d AS (
  SELECT {sqltext.clean_scout_select()},
         coalesce(CAST({sqltext.int_rule('mes')} AS BIGINT), -1099511627776) AS m,
         coalesce(CAST({sqltext.int_rule('dia')} AS BIGINT), -1099511627776) AS dd
  FROM scouts_brutos),
k AS (SELECT * FROM d WHERE id_atleta IS NOT NULL AND ano IS NOT NULL AND rodada IS NOT NULL)
SELECT DISTINCT {', '.join(schema.SCOUT_COLUMNS)} FROM (
  SELECT *, max({{'m': m, 'd': dd}}) OVER (PARTITION BY id_atleta, ano, rodada) AS newest FROM k)
WHERE newest.m = m AND newest.d = dd
"""


def sort_clubs(clubs: DataFrame) -> DataFrame:
    """Clean clubs numbered 0..n-1 in club id order (then name; NULLs first), as the hand-kept list is sorted."""
    from varzea.operators import with_gapless_ordinal

    order = [F.col("id_clube").asc_nulls_first(), F.col("clube").asc_nulls_first()]
    return with_gapless_ordinal(clubs, "ordinal", order_by=order)


SORT_CLUBS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY id_clube ASC NULLS FIRST, clube ASC NULLS FIRST) - 1 AS BIGINT) AS ordinal,
       clube, id_clube
FROM ({CLEAN_CLUBS_SQL})
"""

UNION_SEASONS_SQL = sqltext.roster_union()
