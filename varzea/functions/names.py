"""Nickname folding for matching spellings of one name.

Spark has no Unicode normalization function, so the fold runs as a vectorized
pandas UDF (Arrow batches); all grouping around it stays in Spark.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fold_text(text: str | None) -> str | None:
    """Compatibility-decompose, drop combining marks, lower-case, squeeze white space."""
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFKD", text)
    stripped = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return " ".join(stripped.lower().split())


@F.pandas_udf(T.StringType())
def _fold_series(values: pd.Series) -> pd.Series:
    return values.map(fold_text, na_action="ignore")


def fold_name(c: str | Column) -> Column:
    """Folded form of a nickname column (NULL stays NULL)."""
    return _fold_series(F.col(c) if isinstance(c, str) else c)
