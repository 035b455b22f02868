"""Reusable DataFrame building blocks."""

from marquee.operators.relational import (
    distinct_rows,
    explode_array,
    extreme_rows,
    flatten_struct,
    global_sort,
    group_avg,
    group_count,
    keep_keys,
    latest_per_key,
    left_join_lookup,
    percent_of_total,
    project_columns,
    rename_and_drop,
    top_k,
    window_count,
    zip_pairs,
)

__all__ = [
    "distinct_rows",
    "explode_array",
    "extreme_rows",
    "flatten_struct",
    "global_sort",
    "group_avg",
    "group_count",
    "keep_keys",
    "latest_per_key",
    "left_join_lookup",
    "percent_of_total",
    "project_columns",
    "rename_and_drop",
    "top_k",
    "window_count",
    "zip_pairs",
]
