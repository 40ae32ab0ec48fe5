"""Deduplication operators that select one row per key.

These use aggregations rather than windows: partial aggregation reduces each task's input to one row
per key before the shuffle, so a skewed key costs no more than any other.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order` values for each key. Rows that tie must be exact duplicates."""
    value_columns = [name for name in df.columns if name not in (*keys, *order)]
    return _select_row_per_key(
        df, keys, "max", [f"`{name}`" for name in (*order, *value_columns)]
    )


def get_min_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the minimum row for each key, comparing non-key columns from left to right with nulls last."""
    value_columns = [name for name in df.columns if name not in keys]
    return _select_row_per_key(
        df,
        keys,
        "min",
        [f"`{name}` IS NULL AS `lacks_{name}`, `{name}`" for name in value_columns],
    )


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], agg_function: str, fields: Sequence[str]
) -> DataFrame:
    selected_df = df.groupBy(*keys).agg(
        F.expr(f"{agg_function}(struct({', '.join(fields)})) AS chosen")
    )
    return selected_df.selectExpr(
        *[f"`{name}`" if name in keys else f"chosen.`{name}`" for name in df.columns]
    )
