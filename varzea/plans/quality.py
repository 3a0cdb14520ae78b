"""Data-quality reports on the raw exports and the clean tables.

They explain where rows go: headers that are missing or unexpected, values
that fail the lenient number rules, keys that find no partner in a join, and
conflicting versions of one record. Aggregations run before any join, so a
report's work is one pass per input plus joins of small aggregated tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from varzea import schema
from varzea.functions import decode, float_text_ok, int_text_fractional, to_float, to_int
from varzea.operators import equi_join, row_hashes
from varzea.plans import sqltext
from varzea.plans.cleaning import CLEAN_CLUBS_SQL, CLEAN_ROSTERS_SQL, CLEAN_SCOUTS_SQL
from varzea.sources import RawInputs, header_report
from varzea.sources.headers import require_headers

# Raw scout columns read with the integer rule, and with the float rule.
SCOUT_INT_RAW = ["AtletaID", "Rodada", "ClubeID", "ano", *schema.COUNTERS]
SCOUT_FLOAT_RAW = ["PontosMedia", "Preco", "PrecoVariacao"]
# Raw scout columns a usable row cannot lack.
SCOUT_KEY_RAW = ["AtletaID", "Rodada", "ano"]


def required_headers() -> dict[str, list[str]]:
    """Headers each raw table must carry, by table name."""
    required = {schema.SCOUTS_TABLE: schema.SCOUT_REQUIRED, schema.CLUBS_TABLE: schema.CLUB_REQUIRED}
    for year, table in schema.ROSTER_TABLES.items():
        required[table] = [schema.ROSTER_ID_HEADER[year], *schema.ROSTER_OTHER_HEADERS]
    return required


def dropped_headers() -> dict[str, list[str]]:
    """Headers each raw table may carry and the cleaning jobs drop on purpose."""
    dropped = {schema.SCOUTS_TABLE: schema.SCOUT_DROPPED, schema.CLUBS_TABLE: schema.CLUB_DROPPED}
    for table in schema.ROSTER_TABLES.values():
        dropped[table] = []
    return dropped


def raw_header_validation(spark: SparkSession, raw: RawInputs) -> DataFrame:
    """(table, required column, present) for every raw input; reads schemas only.

    Raises an error that names the missing headers if there are any.
    """
    for name, df in raw.tables().items():
        require_headers(df, name, required_headers()[name])
    return header_report(spark, raw.tables(), required_headers())


def unexpected_raw_columns(spark: SparkSession, raw: RawInputs) -> DataFrame:
    """Raw columns that are neither required nor on a drop list, per table."""
    required, dropped = required_headers(), dropped_headers()
    rows = [
        (table, column)
        for table, df in raw.tables().items()
        for column in df.columns
        if column not in required[table] and column not in dropped[table]
    ]
    out = T.StructType([T.StructField("table_name", T.StringType(), False), T.StructField("column_name", T.StringType(), False)])
    return spark.createDataFrame(rows, out)


def cast_failure_profile(scouts_raw: DataFrame) -> DataFrame:
    """Per raw numeric scout column: rows, NULLs, 'NA' markers, failed and fractional values.

    One pass over the scouts computes every column's counters at once.
    """
    def counters(column: str, is_int: bool):
        c = F.col(column)
        ok = to_int(c).isNotNull() if is_int else float_text_ok(c)
        fractional = F.count(F.when(int_text_fractional(c), 1)) if is_int else F.lit(0)
        return [
            F.count(F.when(c.isNull(), 1)).alias(f"{column}__nulls"),
            F.count(F.when(F.trim(c) == "NA", 1)).alias(f"{column}__na"),
            F.count(F.when(c.isNotNull() & ~ok, 1)).alias(f"{column}__failed"),
            fractional.alias(f"{column}__fractional"),
        ]

    columns = [(c, True) for c in SCOUT_INT_RAW] + [(c, False) for c in SCOUT_FLOAT_RAW]
    aggs = [F.count(F.lit(1)).alias("__total")]
    for column, is_int in columns:
        aggs.extend(counters(column, is_int))
    one_row = scouts_raw.agg(*aggs)
    profile = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(column).alias("column_name"),
                    F.col("__total").alias("total"),
                    F.col(f"{column}__nulls").cast("long").alias("nulls"),
                    F.col(f"{column}__na").cast("long").alias("na"),
                    F.col(f"{column}__failed").cast("long").alias("failed"),
                    F.col(f"{column}__fractional").cast("long").alias("fractional"),
                )
                for column, _ in columns
            ]
        )
    ).alias("p")
    return one_row.select(profile).select("p.*")


def position_code_profile(scouts_raw: DataFrame, rosters_raw: dict[int, DataFrame]) -> DataFrame:
    """Raw position codes of scouts and rosters with their decoded label and row count."""
    scouts = (
        scouts_raw.groupBy(F.col("Posicao").alias("raw_code"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit("scouts").alias("source"), "raw_code", decode("raw_code", schema.POSITION_BY_ABBREV).alias("label"), "rows")
    )
    codes = reduce(DataFrame.unionAll, [df.select(F.col("PosicaoID").alias("raw_code")) for _, df in sorted(rosters_raw.items())])
    rosters = (
        codes.groupBy("raw_code")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit("rosters").alias("source"), "raw_code", decode("raw_code", schema.POSITION_BY_CODE).alias("label"), "rows")
    )
    return scouts.unionByName(rosters)


def club_name_conflicts(clubs: DataFrame) -> DataFrame:
    """Club ids carrying two or more names after cleaning (NULL name last)."""
    per_id = clubs.where(F.col("id_clube").isNotNull()).groupBy("id_clube").agg(
        F.count(F.lit(1)).alias("n_names"),
        F.array_sort(F.collect_list("clube")).alias("named"),
        (F.count(F.lit(1)) > F.count("clube")).alias("has_null"),
    )
    names = F.when(
        F.col("has_null"), F.concat(F.col("named"), F.array(F.lit(None).cast("string")))
    ).otherwise(F.col("named"))
    return per_id.where(F.col("n_names") >= 2).select("id_clube", "n_names", names.alias("names"))


def unknown_club_scouts(scouts: DataFrame, clubs: DataFrame) -> DataFrame:
    """Clean scout rows whose club id (NULL included) has no club: rows and players per id."""
    known = clubs.where(F.col("id_clube").isNotNull()).select("id_clube").distinct()
    lost = equi_join(scouts.select("id_clube", "id_atleta"), known, ["id_clube"], "left_anti")
    return lost.groupBy("id_clube").agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("id_atleta").alias("players"))


def unknown_player_scouts(scouts: DataFrame, rosters: DataFrame) -> DataFrame:
    """Scout player-seasons whose player has no roster row in any season."""
    known = rosters.where(F.col("id_atleta").isNotNull()).select("id_atleta").distinct()
    # Counted before the join, so a player with very many rows brings one row for each season.
    counted = scouts.where(F.col("id_atleta").isNotNull()).groupBy("id_atleta", "ano").agg(F.count(F.lit(1)).alias("rows"))
    return equi_join(counted, known, ["id_atleta"], "left_anti").select("id_atleta", "ano", "rows")


def rostered_without_scouts(scouts: DataFrame, rosters: DataFrame) -> DataFrame:
    """Roster player-seasons with no scout row in the same season."""
    # One grouping of both sides reads each table once.
    rostered = rosters.select("id_atleta", "ano", F.lit(False).alias("scouted"))
    scouted = scouts.select("id_atleta", "ano", F.lit(True).alias("scouted"))
    seen = rostered.unionByName(scouted).where(F.col("id_atleta").isNotNull() & F.col("ano").isNotNull())
    return seen.groupBy("id_atleta", "ano").agg(F.max("scouted").alias("scouted")).where(~F.col("scouted")).drop("scouted")


def conflicting_scout_keys(scouts: DataFrame) -> DataFrame:
    """Player-rounds with several distinct clean rows, and the columns that differ."""
    keys = ["id_atleta", "ano", "rodada"]
    others = [c for c in schema.SCOUT_COLUMNS if c not in keys]
    keyed = scouts.where(F.col("id_atleta").isNotNull() & F.col("ano").isNotNull() & F.col("rodada").isNotNull())

    def differs(c: str):
        some_null = (F.count(c) > 0) & (F.count(c) < F.count(F.lit(1)))
        return F.when((F.min(c) != F.max(c)) | some_null, F.lit(c))

    per_key = keyed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("versions"),
        F.array_sort(F.array_compact(F.array(*[differs(c) for c in others]))).alias("differing"),
    )
    return per_key.where(F.col("versions") >= 2)


def scout_roster_position_mismatch(scouts: DataFrame, rosters: DataFrame) -> DataFrame:
    """Scout positions that differ from the same season's roster positions, with scout row counts."""
    scouted = (
        scouts.where(F.col("id_atleta").isNotNull() & F.col("ano").isNotNull())
        .groupBy("id_atleta", "ano", F.col("posicao").alias("scout_posicao"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    rostered = (
        rosters.where(F.col("id_atleta").isNotNull())
        .select("id_atleta", "ano", F.col("posicao").alias("roster_posicao"))
        .distinct()
    )
    pairs = equi_join(scouted, rostered, ["id_atleta", "ano"])
    return pairs.where(~F.col("scout_posicao").eqNullSafe(F.col("roster_posicao"))).select(
        "id_atleta", "ano", "scout_posicao", "roster_posicao", "rows"
    )


def duplicate_row_report(raw: RawInputs) -> DataFrame:
    """Rows, distinct rows (all columns, NULLs equal) and repeats of every raw table.

    Rows are compared by 128 bits of hashes, so wide rows are neither shuffled nor held.
    """
    parts = []
    for name, df in raw.tables().items():
        copies = df.select(*row_hashes(df.columns)).groupBy("_hash1", "_hash2").agg(F.count(F.lit(1)).alias("__copies"))
        parts.append(
            copies.agg(
                F.coalesce(F.sum("__copies"), F.lit(0)).cast("long").alias("total"),
                F.count(F.lit(1)).alias("distinct_rows"),
            ).select(F.lit(name).alias("table_name"), "total", "distinct_rows", (F.col("total") - F.col("distinct_rows")).alias("repeated"))
        )
    return reduce(DataFrame.unionByName, parts)


def quarantine_reasons(scouts_raw: DataFrame):
    """Sorted names of the raw columns that make a scout row unusable (empty when usable)."""
    failures = []
    for column in SCOUT_INT_RAW:
        c = F.col(column)
        bad = c.isNotNull() & to_int(c).isNull()
        if column in SCOUT_KEY_RAW:
            bad = c.isNull() | bad
        failures.append(F.when(bad, F.lit(column)))
    return F.array_sort(F.array_compact(F.array(*failures)))


def split_scouts(scouts_raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted raw rows, quarantined raw rows with a ``reasons`` column)."""
    tagged = scouts_raw.withColumn("reasons", quarantine_reasons(scouts_raw))
    accepted = tagged.where(F.size("reasons") == 0).drop("reasons")
    quarantined = tagged.where(F.size("reasons") > 0)
    return accepted, quarantined


def round_calendar(scouts_raw: DataFrame) -> DataFrame:
    """First and last record date ('MM-DD') and raw row count per season and round."""
    dated = scouts_raw.select(
        to_int("ano").alias("ano"), to_int("Rodada").alias("rodada"), to_int("mes").alias("mes"), to_int("dia").alias("dia")
    ).where(F.col("ano").isNotNull() & F.col("rodada").isNotNull() & F.col("mes").isNotNull() & F.col("dia").isNotNull())
    per_round = dated.groupBy("ano", "rodada").agg(
        F.min(F.struct("mes", "dia")).alias("first"), F.max(F.struct("mes", "dia")).alias("last"), F.count(F.lit(1)).alias("rows")
    )
    return per_round.select(
        "ano",
        "rodada",
        F.format_string("%02d-%02d", "first.mes", "first.dia").alias("first_date"),
        F.format_string("%02d-%02d", "last.mes", "last.dia").alias("last_date"),
        "rows",
    )


def club_match_scores(scouts_raw: DataFrame) -> DataFrame:
    """Distinct match scores and predictions reported per club and round."""
    scores = scouts_raw.select(
        to_int("ClubeID").alias("id_clube"),
        to_int("ano").alias("ano"),
        to_int("Rodada").alias("rodada"),
        to_float("home_score_x", "double").alias("home_score"),
        to_float("away_score_x", "double").alias("away_score"),
        to_float("pred_home_score", "double").alias("pred_home"),
        to_float("pred_away_score", "double").alias("pred_away"),
    )
    values = ["home_score", "away_score", "pred_home", "pred_away"]
    keep = F.col("id_clube").isNotNull() & F.col("ano").isNotNull() & F.col("rodada").isNotNull()
    keep = keep & ~reduce(lambda a, b: a & b, [F.col(v).isNull() for v in values])
    return scores.where(keep).distinct()


CAST_FAILURE_PROFILE_SQL = "\nUNION ALL\n".join(
    [
        f"""SELECT '{c}' AS column_name, count(*) AS total, count(*) FILTER (WHERE "{c}" IS NULL) AS nulls,
       count(*) FILTER (WHERE trim("{c}") = 'NA') AS na,
       count(*) FILTER (WHERE "{c}" IS NOT NULL AND {sqltext.int_rule(f'"{c}"')} IS NULL) AS failed,
       count(*) FILTER (WHERE {sqltext.int_rule(f'"{c}"')} IS NOT NULL AND regexp_matches(trim("{c}"), '[.][0-9]*[1-9]')) AS fractional
FROM scouts_brutos"""
        for c in SCOUT_INT_RAW
    ]
    + [
        f"""SELECT '{c}' AS column_name, count(*) AS total, count(*) FILTER (WHERE "{c}" IS NULL) AS nulls,
       count(*) FILTER (WHERE trim("{c}") = 'NA') AS na,
       count(*) FILTER (WHERE "{c}" IS NOT NULL AND {sqltext.float_rule(f'"{c}"')} IS NULL) AS failed,
       CAST(0 AS BIGINT) AS fractional
FROM scouts_brutos"""
        for c in SCOUT_FLOAT_RAW
    ]
)

POSITION_CODE_PROFILE_SQL = f"""
SELECT 'scouts' AS source, Posicao AS raw_code, {sqltext.decode('Posicao', schema.POSITION_BY_ABBREV)} AS label, count(*) AS rows
FROM scouts_brutos GROUP BY Posicao
UNION ALL
SELECT 'rosters' AS source, PosicaoID AS raw_code, {sqltext.decode('PosicaoID', schema.POSITION_BY_CODE)} AS label, count(*) AS rows
FROM ({' UNION ALL '.join(f'SELECT PosicaoID FROM {t}' for t in schema.ROSTER_TABLES.values())}) GROUP BY PosicaoID
"""

CLUB_NAME_CONFLICTS_SQL = f"""
WITH c AS ({CLEAN_CLUBS_SQL})
SELECT id_clube, count(*) AS n_names, list_sort(list(clube), 'ASC', 'NULLS LAST') AS names
FROM c WHERE id_clube IS NOT NULL GROUP BY id_clube HAVING count(*) >= 2
"""

UNKNOWN_CLUB_SCOUTS_SQL = f"""
WITH s AS ({CLEAN_SCOUTS_SQL}), c AS ({CLEAN_CLUBS_SQL})
SELECT id_clube, count(*) AS rows, count(DISTINCT id_atleta) AS players
FROM s WHERE id_clube IS NULL OR id_clube NOT IN (SELECT id_clube FROM c WHERE id_clube IS NOT NULL)
GROUP BY id_clube
"""

UNKNOWN_PLAYER_SCOUTS_SQL = f"""
WITH s AS ({CLEAN_SCOUTS_SQL}), r AS ({CLEAN_ROSTERS_SQL})
SELECT id_atleta, ano, count(*) AS rows
FROM s WHERE id_atleta IS NOT NULL AND id_atleta NOT IN (SELECT id_atleta FROM r WHERE id_atleta IS NOT NULL)
GROUP BY id_atleta, ano
"""

ROSTERED_WITHOUT_SCOUTS_SQL = f"""
WITH s AS ({CLEAN_SCOUTS_SQL}), r AS ({CLEAN_ROSTERS_SQL})
SELECT DISTINCT id_atleta, ano FROM r
WHERE id_atleta IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM s WHERE s.id_atleta = r.id_atleta AND s.ano = r.ano)
"""

CONFLICTING_SCOUT_KEYS_SQL = f"""
WITH s AS ({CLEAN_SCOUTS_SQL})
SELECT id_atleta, ano, rodada, count(*) AS versions,
       list_sort(list_filter([{', '.join(
           f"CASE WHEN min({c}) <> max({c}) OR (count({c}) > 0 AND count({c}) < count(*)) THEN '{c}' END"
           for c in schema.SCOUT_COLUMNS if c not in ('id_atleta', 'ano', 'rodada'))}], lambda x: x IS NOT NULL)) AS differing
FROM s WHERE id_atleta IS NOT NULL AND ano IS NOT NULL AND rodada IS NOT NULL
GROUP BY id_atleta, ano, rodada HAVING count(*) >= 2
"""

SCOUT_ROSTER_POSITION_MISMATCH_SQL = f"""
WITH s AS ({CLEAN_SCOUTS_SQL}), r AS ({CLEAN_ROSTERS_SQL}),
sc AS (SELECT id_atleta, ano, posicao AS scout_posicao, count(*) AS rows FROM s
       WHERE id_atleta IS NOT NULL AND ano IS NOT NULL GROUP BY id_atleta, ano, posicao),
rp AS (SELECT DISTINCT id_atleta, ano, posicao AS roster_posicao FROM r WHERE id_atleta IS NOT NULL)
SELECT sc.id_atleta, sc.ano, scout_posicao, roster_posicao, rows
FROM sc JOIN rp ON sc.id_atleta = rp.id_atleta AND sc.ano = rp.ano
WHERE scout_posicao IS DISTINCT FROM roster_posicao
"""

DUPLICATE_ROW_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS total,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows,
       (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated"""
    for t in schema.RAW_TABLES
)

QUARANTINE_SCOUT_ROWS_SQL = f"""
SELECT AtletaID, Rodada, ano, reasons FROM (
  SELECT AtletaID, Rodada, ano, list_sort(list_filter([{', '.join(
      f"CASE WHEN {'\"' + c + '\" IS NULL OR ' if c in SCOUT_KEY_RAW else ''}(\"{c}\" IS NOT NULL AND {sqltext.int_rule(chr(34) + c + chr(34))} IS NULL) THEN '{c}' END"
      for c in SCOUT_INT_RAW)}], lambda x: x IS NOT NULL)) AS reasons
  FROM scouts_brutos) WHERE len(reasons) > 0
"""

ROUND_CALENDAR_SQL = f"""
WITH d AS (SELECT {sqltext.int_rule('ano')} AS ano, {sqltext.int_rule('Rodada')} AS rodada,
                  {sqltext.int_rule('mes')} AS mes, {sqltext.int_rule('dia')} AS dia FROM scouts_brutos)
SELECT ano, rodada, printf('%02d-%02d', min({{'m': mes, 'd': dia}}).m, min({{'m': mes, 'd': dia}}).d) AS first_date,
       printf('%02d-%02d', max({{'m': mes, 'd': dia}}).m, max({{'m': mes, 'd': dia}}).d) AS last_date, count(*) AS rows
FROM d WHERE ano IS NOT NULL AND rodada IS NOT NULL AND mes IS NOT NULL AND dia IS NOT NULL
GROUP BY ano, rodada
"""

CLUB_MATCH_SCORES_SQL = f"""
SELECT DISTINCT * FROM (
  SELECT {sqltext.int_rule('ClubeID')} AS id_clube, {sqltext.int_rule('ano')} AS ano, {sqltext.int_rule('Rodada')} AS rodada,
         {sqltext.float_rule('home_score_x', 'DOUBLE')} AS home_score, {sqltext.float_rule('away_score_x', 'DOUBLE')} AS away_score,
         {sqltext.float_rule('pred_home_score', 'DOUBLE')} AS pred_home, {sqltext.float_rule('pred_away_score', 'DOUBLE')} AS pred_away
  FROM scouts_brutos)
WHERE id_clube IS NOT NULL AND ano IS NOT NULL AND rodada IS NOT NULL
  AND NOT (home_score IS NULL AND away_score IS NULL AND pred_home IS NULL AND pred_away IS NULL)
"""

def _required_rows_sql() -> str:
    rows = [f"('{t}', '{c}')" for t, cols in required_headers().items() for c in cols]
    return "SELECT * FROM (VALUES " + ", ".join(rows) + ") AS r(table_name, column_name)"


def _dropped_rows_sql() -> str:
    rows = [f"('{t}', '{c}')" for t, cols in dropped_headers().items() for c in cols]
    return "SELECT * FROM (VALUES " + ", ".join(rows) + ") AS d(table_name, column_name)"


RAW_HEADER_VALIDATION_SQL = f"""
WITH r AS ({_required_rows_sql()}),
present AS (SELECT table_name, column_name FROM information_schema.columns)
SELECT r.table_name, r.column_name,
       EXISTS (SELECT 1 FROM present p WHERE p.table_name = r.table_name AND p.column_name = r.column_name) AS present
FROM r
"""

UNEXPECTED_RAW_COLUMNS_SQL = f"""
SELECT table_name, column_name FROM information_schema.columns
WHERE table_name IN ({', '.join(f"'{t}'" for t in schema.RAW_TABLES)})
  AND (table_name, column_name) NOT IN (SELECT * FROM ({_required_rows_sql()}))
  AND (table_name, column_name) NOT IN (SELECT * FROM ({_dropped_rows_sql()}))
"""


def round_reconciliation(scouts_raw: DataFrame, clubs: DataFrame, rosters: DataFrame, fact_df: DataFrame) -> DataFrame:
    """Where rows go between the raw file and the fact, per season and round (NULLs as groups).

    raw_rows: raw rows; clean_rows: distinct clean rows; without_club: clean rows
    lost at the club join; without_roster: club-matched clean rows whose player
    has no roster row in any season; fact_rows: rows of the fact.
    """
    from varzea.plans.cleaning import parse_scouts

    keys = ["ano", "rodada"]
    raw_counts = scouts_raw.select(to_int("ano").alias("ano"), to_int("Rodada").alias("rodada")).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("raw_rows")
    )
    clean = parse_scouts(scouts_raw).distinct()
    known_clubs = clubs.where(F.col("id_clube").isNotNull()).select("id_clube").distinct().withColumn("has_club", F.lit(True))
    known_players = rosters.where(F.col("id_atleta").isNotNull()).select("id_atleta").distinct().withColumn("has_roster", F.lit(True))
    flagged = equi_join(equi_join(clean.select("ano", "rodada", "id_clube", "id_atleta"), known_clubs, ["id_clube"], "left"), known_players, ["id_atleta"], "left")
    clean_counts = flagged.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("clean_rows"),
        F.count(F.when(F.col("has_club").isNull(), 1)).alias("without_club"),
        F.count(F.when(F.col("has_club") & F.col("has_roster").isNull(), 1)).alias("without_roster"),
    )
    fact_counts = fact_df.groupBy(*keys).agg(F.count(F.lit(1)).alias("fact_rows"))
    joined = raw_counts.join(clean_counts, [raw_counts[k].eqNullSafe(clean_counts[k]) for k in keys], "left").select(
        raw_counts["ano"], raw_counts["rodada"], "raw_rows", "clean_rows", "without_club", "without_roster"
    )
    out = joined.join(fact_counts, [joined[k].eqNullSafe(fact_counts[k]) for k in keys], "left").select(
        joined["ano"], joined["rodada"], "raw_rows", "clean_rows", "without_club", "without_roster",
        F.coalesce(F.col("fact_rows"), F.lit(0)).cast("long").alias("fact_rows"),
    )
    return out


def _round_reconciliation_sql() -> str:
    from varzea.plans.fact import PLAYER_ROUND_FACT_SQL

    return f"""
WITH s AS ({CLEAN_SCOUTS_SQL}), c AS ({CLEAN_CLUBS_SQL}), r AS ({CLEAN_ROSTERS_SQL}), f AS ({PLAYER_ROUND_FACT_SQL}),
raw AS (SELECT {sqltext.int_rule('ano')} AS ano, {sqltext.int_rule('Rodada')} AS rodada, count(*) AS raw_rows
        FROM scouts_brutos GROUP BY ALL),
flags AS (SELECT s.ano, s.rodada,
                 s.id_clube IN (SELECT id_clube FROM c WHERE id_clube IS NOT NULL) AS has_club,
                 s.id_atleta IN (SELECT id_atleta FROM r WHERE id_atleta IS NOT NULL) AS has_roster
          FROM s),
cl AS (SELECT ano, rodada, count(*) AS clean_rows,
              count(*) FILTER (WHERE NOT coalesce(has_club, false)) AS without_club,
              count(*) FILTER (WHERE coalesce(has_club, false) AND NOT coalesce(has_roster, false)) AS without_roster
       FROM flags GROUP BY ALL),
fc AS (SELECT ano, rodada, count(*) AS fact_rows FROM f GROUP BY ALL)
SELECT raw.ano, raw.rodada, raw_rows, clean_rows, without_club, without_roster, coalesce(fact_rows, 0) AS fact_rows
FROM raw LEFT JOIN cl ON raw.ano IS NOT DISTINCT FROM cl.ano AND raw.rodada IS NOT DISTINCT FROM cl.rodada
         LEFT JOIN fc ON raw.ano IS NOT DISTINCT FROM fc.ano AND raw.rodada IS NOT DISTINCT FROM fc.rodada
"""


ROUND_RECONCILIATION_SQL = _round_reconciliation_sql()
