"""Fragments for the DuckDB reference SQL kept beside each builder.

The reference SQL states independently what a builder returns, so tests can
compare Spark's answer with DuckDB's over the same tables. These helpers spell
the text rules of :mod:`varzea.functions.numbers` in DuckDB SQL.
"""

from __future__ import annotations

from varzea import schema
from varzea.functions.numbers import (
    FLOAT_TEXT_PATTERN,
    INT_TEXT_PATTERN,
    NAN_SPELLINGS,
    NEGATIVE_INFINITY_SPELLINGS,
    POSITIVE_INFINITY_SPELLINGS,
)


def _quoted(values: list[str]) -> str:
    return ", ".join(f"'{v}'" for v in values)


def int_rule(col: str) -> str:
    t = f"trim({col})"
    pattern = INT_TEXT_PATTERN.strip("^$")
    return (
        f"(CASE WHEN regexp_full_match({t}, '{pattern}') THEN TRY_CAST("
        f"regexp_extract({t}, '^([+-]?)', 1) || '0' || regexp_extract({t}, '^[+-]?([0-9]*)', 1)"
        f" AS INTEGER) END)"
    )


def int_ok(col: str) -> str:
    return f"({int_rule(col)} IS NOT NULL)"


def float_rule(col: str, type_name: str = "FLOAT") -> str:
    t = f"trim({col})"
    pattern = FLOAT_TEXT_PATTERN.strip("^$")
    return (
        f"(CASE WHEN regexp_full_match({t}, '{pattern}') THEN TRY_CAST({t} AS {type_name})"
        f" WHEN lower({t}) IN ({_quoted(NAN_SPELLINGS)}) THEN CAST('nan' AS {type_name})"
        f" WHEN lower({t}) IN ({_quoted(POSITIVE_INFINITY_SPELLINGS)}) THEN CAST('inf' AS {type_name})"
        f" WHEN lower({t}) IN ({_quoted(NEGATIVE_INFINITY_SPELLINGS)}) THEN CAST('-inf' AS {type_name}) END)"
    )


def decode(col: str, mapping: dict[str, str]) -> str:
    whens = " ".join(f"WHEN {col} = '{k}' THEN '{v}'" for k, v in mapping.items())
    return f"(CASE {whens} END)"


def clean_scout_select() -> str:
    """SELECT list turning raw scout text into the clean scout columns."""
    parts = []
    for raw, clean in schema.SCOUT_RENAMES.items():
        src = f'"{raw}"'
        if clean in schema.SCOUT_INT_COLUMNS:
            parts.append(f"{int_rule(src)} AS {clean}")
        elif clean in schema.SCOUT_FLOAT_COLUMNS:
            parts.append(f"{float_rule(src)} AS {clean}")
        elif clean == "posicao":
            parts.append(f"{decode(src, schema.POSITION_BY_ABBREV)} AS posicao")
        else:
            parts.append(f"{src} AS {clean}")
    return ",\n       ".join(parts)


def club_name_override() -> str:
    whens = " ".join(f"WHEN id = '{k}' THEN '{v}'" for k, v in schema.CLUB_NAME_OVERRIDES.items())
    return f"(CASE {whens} ELSE {schema.CLUB_NAME_RAW} END)"


def roster_union() -> str:
    parts = []
    for year, table in schema.ROSTER_TABLES.items():
        id_col = schema.ROSTER_ID_HEADER[year]
        parts.append(
            f"SELECT {int_rule(id_col)} AS id_atleta, Apelido AS atleta, {int_rule('ClubeID')} AS id_clube, "
            f"PosicaoID AS id_posicao, CAST({year} AS INTEGER) AS ano, "
            f"{decode('PosicaoID', schema.POSITION_BY_CODE)} AS posicao FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)
