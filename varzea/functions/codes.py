"""Code tables as column expressions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode(c: str | Column, mapping: dict[str, str]) -> Column:
    """Exact, case-sensitive lookup of ``mapping``; unknown codes and NULL give NULL."""
    src = _col(c)
    items = list(mapping.items())
    first_code, first_label = items[0]
    expr = F.when(src == first_code, F.lit(first_label))
    return reduce(lambda e, kv: e.when(src == kv[0], F.lit(kv[1])), items[1:], expr)


def override_by_text(key: str | Column, target: str | Column, mapping: dict[str, str]) -> Column:
    """``mapping[key]`` where the key text matches exactly, otherwise ``target``."""
    k = _col(key)
    items = list(mapping.items())
    expr = F.when(k == items[0][0], F.lit(items[0][1]))
    for code, value in items[1:]:
        expr = expr.when(k == code, F.lit(value))
    return expr.otherwise(_col(target))


def remap_values(c: str | Column, mapping: dict) -> Column:
    """Replace listed values, pass every other value (NULL included) through."""
    src = _col(c)
    items = list(mapping.items())
    expr = F.when(src == items[0][0], F.lit(items[0][1]))
    for old, new in items[1:]:
        expr = expr.when(src == old, F.lit(new))
    return expr.otherwise(src)
