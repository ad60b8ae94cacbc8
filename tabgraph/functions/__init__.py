"""Column-level helpers built from Spark built-ins."""

from tabgraph.functions.scalars import (
    ascii_lower,
    classify_bands,
    col_of,
    js_round,
    scale_linear,
    scale_log,
    scale_sqrt,
    strip_one_suffix,
    threshold_bin,
    threshold_bin_array,
)

__all__ = [
    "ascii_lower",
    "classify_bands",
    "col_of",
    "js_round",
    "scale_linear",
    "scale_log",
    "scale_sqrt",
    "strip_one_suffix",
    "threshold_bin",
    "threshold_bin_array",
]
