"""Exact percentiles for groups of any size.

Spark's `percentile` holds all distinct values of a group in one task. That works for low-cardinality
values such as rounded rates, but not for durations or amounts. Here the values remain distributed as
rows, and a cumulative count locates the two values on either side of each percentile.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from winledger.operators.ordering import apply_sliced_window

FREQUENCY_COLUMN = "frequency"


def compute_exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    percents: Mapping[str, int],
    also: Sequence[Column] = (),
) -> DataFrame:
    """Return one row per group, with a linearly interpolated percentile of `value` for each of `percents`.

    Nulls are ignored; an all-null group gets null percentiles. `also` adds aggregates over the
    group's histogram, which has the columns named by `value` and `FREQUENCY_COLUMN`.
    """
    histogram = df.groupBy(*keys, value).agg(F.count("*").alias(FREQUENCY_COLUMN))
    non_null_count = F.when(
        F.col(value).isNotNull(), F.col(FREQUENCY_COLUMN)
    ).otherwise(0)
    ranked_df = apply_sliced_window(
        histogram,
        keys,
        [value],
        running={"_upto": non_null_count},
        totals={"_of": non_null_count},
    )
    percentiles = [
        _interpolate_percentile(value, percent).alias(name)
        for name, percent in percents.items()
    ]
    return ranked_df.groupBy(*keys).agg(*percentiles, *also)


def _interpolate_percentile(value: str, percent: int) -> Column:
    """Interpolate between adjacent ranks. Ranks are scaled by 100 so rounding errors cannot select the wrong row."""
    scaled_rank = f"(_of - 1) * {percent}"
    lower = f"double(min(CASE WHEN _upto > {scaled_rank} DIV 100 THEN `{value}` END))"
    upper = f"double(min(CASE WHEN _upto > ({scaled_rank} + 99) DIV 100 THEN `{value}` END))"
    return F.expr(f"{lower} + ({upper} - {lower}) * max({scaled_rank} % 100) / 100")
