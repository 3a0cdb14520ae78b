"""Generic table operators: joins, ranking, ordinals, deduplication and previews."""

from varzea.operators.joins import equi_join, has_at_most, mark_possible_matches, salted_join
from varzea.operators.lineage import materialize
from varzea.operators.ranking import rank_by_value
from varzea.operators.tables import (
    preview_text,
    row_hashes,
    row_text,
    union_all_by_name,
)

__all__ = [
    "equi_join",
    "has_at_most",
    "mark_possible_matches",
    "materialize",
    "preview_text",
    "rank_by_value",
    "row_hashes",
    "row_text",
    "salted_join",
    "union_all_by_name",
]
