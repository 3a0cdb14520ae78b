"""Declarative description of the raw exports and the clean tables.

Everything specific to the fantasy-football data lives here: raw header names,
the columns each cleaning job keeps or drops, code tables and fixed
corrections. The operators and plans stay generic and take these values as
arguments.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw table names as they are stored in a data folder.
SCOUTS_TABLE = "scouts_brutos"
CLUBS_TABLE = "times_ids"
ROSTER_TABLES = {
    2014: "jogadores_2014",
    2015: "jogadores_2015",
    2016: "jogadores_2016",
    2017: "jogadores_2017",
}
RAW_TABLES = [SCOUTS_TABLE, CLUBS_TABLE, *ROSTER_TABLES.values()]

# The 18 per-round counters: raw statistic code -> clean column name, in export order.
COUNTERS = {
    "FS": "falta_sofrida",
    "PE": "passe_errado",
    "A": "assistencia",
    "FT": "finalizacao_trave",
    "FD": "finalizacao_defendida",
    "FF": "finalizacao_fora",
    "G": "gol",
    "I": "impedimento",
    "PP": "penalti_perdido",
    "RB": "roubada_bola",
    "FC": "falta_cometida",
    "GC": "gol_contra",
    "CA": "cartao_amarelo",
    "CV": "cartao_vermelho",
    "SG": "jogo_sem_sofrer_gol",
    "DD": "defesa_dificil",
    "DP": "defesa_penalti",
    "GS": "gol_sofrido",
}
COUNTER_COLUMNS = list(COUNTERS.values())

# Raw scout header -> clean name, in the clean table's column order.
SCOUT_RENAMES = {
    "AtletaID": "id_atleta",
    "Rodada": "rodada",
    "ClubeID": "id_clube",
    "Posicao": "posicao",
    "Jogos": "Jogos",
    "Pontos": "pontos",
    "PontosMedia": "pontos_media",
    "Preco": "preco",
    "PrecoVariacao": "preco_variacao",
    **COUNTERS,
    "ano": "ano",
}
SCOUT_REQUIRED = list(SCOUT_RENAMES)

# How each clean scout column is read from its raw text.
SCOUT_INT_COLUMNS = ["id_atleta", "rodada", "id_clube", *COUNTER_COLUMNS, "ano"]
SCOUT_FLOAT_COLUMNS = ["pontos_media", "preco", "preco_variacao"]
SCOUT_TEXT_COLUMNS = ["Jogos", "pontos"]

# Raw scout columns the cleaning job drops on purpose. The export carries two
# averages that are not on this list (avg_CA_l05 and avg_CV); they are reported
# as unexpected columns rather than silently dropped.
SCOUT_DROPPED = [
    "Participou", "Status", "avg_Points", "avg_last05",
    "avg_FS", "avg_FS_l05", "avg_PE", "avg_PE_l05", "avg_A", "avg_A_l05",
    "avg_FT", "avg_FT_l05", "avg_FD", "avg_FD_l05", "avg_FF", "avg_FF_l05",
    "avg_G", "avg_G_l05", "avg_I", "avg_I_l05", "avg_PP", "avg_PP_l05",
    "avg_RB", "avg_RB_l05", "avg_FC", "avg_FC_l05", "avg_GC", "avg_GC_l05",
    "avg_CA", "avg_CV_l05", "avg_SG", "avg_SG_l05", "avg_DD", "avg_DD_l05",
    "avg_DP", "avg_DP_l05", "avg_GS", "avg_GS_l05",
    "risk_points", "mes", "dia", "home_score_x", "away_score_x",
    "pred_home_score", "pred_away_score", "home_attack", "home_defend",
    "variable", "Apelido",
]

# Club list: display name and id are kept, the rest is dropped.
CLUB_NAME_RAW = "nome_jogo"
CLUB_ID_RAW = "id"
CLUB_REQUIRED = [CLUB_NAME_RAW, CLUB_ID_RAW]
CLUB_DROPPED = [
    "nome_cbf", "nome_completo", "cod_older", "cod_2017", "cod_2018",
    "abreviacao", "escudos_60x60", "escudos_45x45", "escudos_30x30",
]

# Fixed club names forced by raw id text (compared as text, before the id is parsed).
CLUB_NAME_OVERRIDES = {"293": "Atlhetico-PR", "354": "Ceará"}

# Club id corrections of the hand-kept club list (old id -> corrected id).
CURATED_CLUB_IDS = {206: 288, 215: 317}

# Roster files: the player id header changed in 2017.
ROSTER_ID_HEADER = {2014: "ID", 2015: "ID", 2016: "ID", 2017: "AtletaID"}
ROSTER_OTHER_HEADERS = ["Apelido", "ClubeID", "PosicaoID"]

# Position codes. Scouts carry an abbreviation, rosters a numeric code; both
# decode exactly (case-sensitive) to the same six labels, anything else to NULL.
POSITION_BY_ABBREV = {
    "gol": "Goleiro",
    "lat": "Lateral",
    "zag": "Zagueiro",
    "mei": "Meia",
    "ata": "Atacante",
    "tec": "Tecnico",
}
POSITION_BY_CODE = {
    "1": "Goleiro",
    "2": "Lateral",
    "3": "Zagueiro",
    "4": "Meia",
    "5": "Atacante",
    "6": "Tecnico",
}
GOALKEEPER = "Goleiro"

# Clean table column orders.
SCOUT_COLUMNS = list(SCOUT_RENAMES.values())
CLUB_COLUMNS = ["clube", "id_clube"]
ROSTER_COLUMNS = ["id_atleta", "atleta", "id_clube", "id_posicao", "ano", "posicao"]
FACT_COLUMNS = [
    "id_atleta", "atleta", "rodada", "id_clube", "clube", "posicao", "pontos",
    "pontos_media", "preco", "preco_variacao", *COUNTER_COLUMNS, "ano",
]
# Scout columns that reach the fact (Jogos and the scout position do not).
FACT_SCOUT_COLUMNS = [c for c in SCOUT_COLUMNS if c not in ("Jogos", "posicao")]

_INT = T.IntegerType()
_FLOAT = T.FloatType()
_STR = T.StringType()


def _type_of(name: str) -> T.DataType:
    if name in SCOUT_INT_COLUMNS or name in ("id_atleta", "id_clube", "ano", "rodada"):
        return _INT
    if name in SCOUT_FLOAT_COLUMNS:
        return _FLOAT
    return _STR


def struct_of(columns: list[str]) -> T.StructType:
    """Declared Spark schema for a list of clean column names."""
    return T.StructType([T.StructField(c, _type_of(c), True) for c in columns])


SCOUT_SCHEMA = struct_of(SCOUT_COLUMNS)
CLUB_SCHEMA = struct_of(CLUB_COLUMNS)
ROSTER_SCHEMA = struct_of(ROSTER_COLUMNS)
FACT_SCHEMA = struct_of(FACT_COLUMNS)
