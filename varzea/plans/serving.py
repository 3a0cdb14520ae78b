"""Single-player lookups for serving a player page."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varzea import schema
from varzea.plans import cleaning
from varzea.plans.fact import SEASON_CORRECT_FACT_SQL, build_season_correct_fact
from varzea.sources import RawInputs
from varzea.plans.cleaning import CLEAN_SCOUTS_SQL


def id_text_prefilter(column: str, player_id: int):
    """A filter on raw id text that keeps every text which can parse to ``player_id``.

    Any accepted spelling ('0123', ' 123 ', '+123', '123.0') contains the id's
    digits, so this keeps all matches; it is a plain substring test that the
    Parquet scan can evaluate before the text is parsed. Only 0 can be written
    without its digit, as in '.5', which reads as 0.
    """
    text = F.col(column)
    digits = text.contains(str(abs(int(player_id))))
    return digits | text.contains(".") if int(player_id) == 0 else digits


def player_career(raw: RawInputs, clubs: DataFrame, player_id: int) -> DataFrame:
    """The season-correct fact rows of one player; empty for an unknown id.

    Raw scout and roster rows are first narrowed by a substring test on the id
    text (pushed to the scan), then parsed and filtered exactly, before any
    join or deduplication, so only that player's rows are shuffled.
    """
    player = F.col("id_atleta") == F.lit(player_id).cast("int")
    scouts = raw.scouts.where(id_text_prefilter("AtletaID", player_id))
    rosters = {
        year: df.where(id_text_prefilter(schema.ROSTER_ID_HEADER.get(year, "ID"), player_id))
        for year, df in raw.rosters.items()
    }
    player_rosters = cleaning.clean_rosters(rosters).where(player)
    return build_season_correct_fact(scouts, clubs, player_rosters).where(player)


def busiest_player(scouts: DataFrame) -> int | None:
    """The player id with the most clean scout rows (smallest id on ties)."""
    top = (
        scouts.where(F.col("id_atleta").isNotNull())
        .groupBy("id_atleta")
        .agg(F.count(F.lit(1)).alias("rows"))
        .orderBy(F.col("rows").desc(), F.col("id_atleta").asc())
        .limit(1)
        .first()
    )
    return None if top is None else int(top["id_atleta"])


PLAYER_CAREER_LOOKUP_SQL = f"""
WITH f AS ({SEASON_CORRECT_FACT_SQL}), s AS ({CLEAN_SCOUTS_SQL})
SELECT * FROM f WHERE id_atleta = (
  SELECT id_atleta FROM s WHERE id_atleta IS NOT NULL GROUP BY id_atleta ORDER BY count(*) DESC, id_atleta LIMIT 1)
"""
