"""Column expressions: lenient number reading, code decoding, name folding."""

from varzea.functions.codes import decode, override_by_text, remap_values
from varzea.functions.names import fold_name
from varzea.functions.numbers import (
    exact_mean,
    exact_sum,
    float_text_ok,
    int_text_fractional,
    int_text_ok,
    to_float,
    to_int,
)

__all__ = [
    "exact_mean",
    "exact_sum",
    "decode",
    "float_text_ok",
    "fold_name",
    "int_text_fractional",
    "int_text_ok",
    "override_by_text",
    "remap_values",
    "to_float",
    "to_int",
]
