"""Operators that work on any DataFrame.

Each one is a plain function from DataFrames to a DataFrame, so it composes
with ``DataFrame.transform`` and stays inside Catalyst: no Python UDFs.
"""

from ontime.operators.aggregates import count_across, positive_totals, stack_columns
from ontime.operators.joins import lookup, reference_table
from ontime.operators.merge import merge_counts, merge_totals
from ontime.operators.ranking import (
    descending,
    rank_within,
    sort_by,
    top_n,
    top_n_per_group,
)

__all__ = [
    "count_across",
    "descending",
    "lookup",
    "merge_counts",
    "merge_totals",
    "positive_totals",
    "rank_within",
    "reference_table",
    "sort_by",
    "stack_columns",
    "top_n",
    "top_n_per_group",
]
