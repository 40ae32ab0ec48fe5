"""Approximate percentiles and frequent values, computed in bounded memory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winledger.operators.frames import explode_variants, alias_columns

_PERCENTILES = (25, 50, 75, 90)


def estimate_deal_percentiles(fact: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate the quartiles and 90th percentile of close value and days to close for each office's won deals.

    Each estimate is an observed value whose rank is off by at most `rank_error` times the group size.
    """
    metrics = ("close_value", "days_to_close")
    fractions = [percent / 100 for percent in _PERCENTILES]
    summaries = [
        F.struct(
            *alias_columns(
                metric=F.lit(metric),
                value_count=F.count(metric),
                cuts=F.approx_percentile(metric, fractions, round(1 / rank_error)),
            )
        )
        for metric in metrics
    ]
    percentile_exprs = [
        f"cuts[{index}] AS p{percent}" for index, percent in enumerate(_PERCENTILES)
    ]
    return (
        fact.filter("is_won")
        .groupBy("regional_office")
        .agg(F.array(*summaries).alias("summaries"))
        .select("regional_office", F.inline("summaries"))
        .filter("value_count > 0")
        .selectExpr("regional_office", "metric", "value_count", *percentile_exprs)
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_percent: float = 1.0
) -> DataFrame:
    """Return the values of string columns that occur in at least `min_percent` percent of rows, with counts.

    A Misra-Gries summary per column yields a bounded candidate set with no false negatives.
    A second scan counts only the candidates, so the full set of distinct values is never shuffled.
    """
    frequent_items = df.freqItems(
        list(columns), support=min_percent / 100 * 0.9
    ).first()
    variants = [
        {
            "column_name": F.lit(name),
            "raw_value": F.when(F.col(name).isin(candidates), F.col(name)),
        }
        for name, candidates in zip(columns, frequent_items)
    ]
    counts = (
        df.select(explode_variants(variants))
        .filter("raw_value IS NOT NULL")
        .groupBy("column_name", "raw_value")
        .agg(F.count("*").alias("approx_count"))
    )
    return counts.filter(
        F.col("approx_count") * 100 >= df.agg(F.count("*") * min_percent).scalar()
    )
