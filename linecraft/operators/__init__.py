"""Composable DataFrame operators."""

from linecraft.operators.keyed import (
    aggregate_mean, count_by_key, distinct_rows, group_values, join_inner,
    mean_by_key, reduce_sum, sum_by_key,
)
from linecraft.operators.rows import (
    filter_contains, filter_not_equal, flatmap_range, flatmap_tags,
    flatmap_tokens, key_by, map_add, map_values, swap_pair,
)
from linecraft.operators.sets import (
    intersect_distinct, subtract_rows, union_all, union_distinct,
)
from linecraft.operators.sketches import approx_distinct, approx_median, heavy_hitters
from linecraft.operators.user import udaf_aggregate, udaf_reduce, udf_scalar, udtf_flatmap

__all__ = [
    "aggregate_mean", "approx_distinct", "approx_median",
    "distinct_rows", "filter_not_equal", "flatmap_range",
    "flatmap_tokens", "group_values", "heavy_hitters",
    "intersect_distinct", "join_inner", "map_add", "map_values",
    "mean_by_key", "reduce_sum", "subtract_rows", "sum_by_key",
     "udaf_aggregate", "udaf_reduce", "udf_scalar",
    "udtf_flatmap", "union_all", "union_distinct",
]
