"""Table operators: each takes DataFrames and column names and returns a lazy DataFrame."""

from railbands.operators.correlation import correlation_matrix
from railbands.operators.histogram import (
    EqualWidthBins,
    edge_histogram,
    fit_bins,
    histogram,
    histogram_markers,
    value_range,
)
from railbands.operators.numbering import row_index
from railbands.operators.profiling import long_values, table_shape, value_counts
from railbands.operators.quantiles import approx_quantiles, exact_quantiles
from railbands.operators.relational import (
    dedupe_by_key,
    drop_columns,
    filter_compare_columns,
    filter_equals,
    filter_nonzero,
    filter_not_null,
    flatten_struct,
    preview_rows,
    select_columns,
    sort_rows,
)

__all__ = [
    "EqualWidthBins",
    "approx_quantiles",
    "correlation_matrix",
    "dedupe_by_key",
    "drop_columns",
    "edge_histogram",
    "exact_quantiles",
    "filter_compare_columns",
    "filter_equals",
    "filter_nonzero",
    "filter_not_null",
    "fit_bins",
    "flatten_struct",
    "histogram",
    "histogram_markers",
    "long_values",
    "preview_rows",
    "row_index",
    "select_columns",
    "sort_rows",
    "table_shape",
    "value_counts",
    "value_range",
]
