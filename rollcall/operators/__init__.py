"""Domain-free DataFrame operators."""

from rollcall.operators.aggregates import (agg_map, agg_string, count_distinct_if, last_two,
                                           majority_vote, pivot_values, with_group_size)
from rollcall.operators.calendar import blackout_dates, expand_recurrences, range_days
from rollcall.operators.dedup import VERSION_ORDER, dedup_latest, flag_single_latest, latest_version
from rollcall.operators.joins import (join_latest, join_nearest_date, join_normalized,
                                      join_onto_spine, join_parent, join_with_fallback,
                                      normalized_key, resolve_key)
from rollcall.operators.matching import first_rule, join_as_of, join_contains, join_not_in
from rollcall.operators.shape import (inline_values, project_contract, recode, require_fields,
                                      split_rows, union_all, union_spine)
from rollcall.operators.reshape import rank_top_k, unpivot_metrics

__all__ = [
    "agg_map", "first_rule", "join_as_of", "join_contains", "join_not_in", "last_two", "latest_version",
    "agg_string", "count_distinct_if", "majority_vote", "pivot_values", "with_group_size",
    "join_nearest_date", "join_normalized", "join_parent", "join_with_fallback", "normalized_key",
    "inline_values", "project_contract", "recode", "require_fields", "split_rows", "union_all",
    "union_spine",
    "blackout_dates", "expand_recurrences", "range_days",
    "VERSION_ORDER", "dedup_latest", "flag_single_latest", "join_latest", "join_onto_spine",
    "resolve_key",
    
     "rank_top_k", "unpivot_metrics",
]
