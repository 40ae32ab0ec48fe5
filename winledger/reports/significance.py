"""Significance tests of each team against all others, corrected for multiple comparisons."""

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from winledger.functions.metrics import if_won
from winledger.functions.text import is_not_blank
from winledger.operators.frames import explode_variants, alias_columns
from winledger.operators.ordering import apply_sliced_window
from winledger.storage.scratch import materialize

# The normal approximation of the mean is unreliable if either sample is smaller than this.
MIN_SAMPLE_SIZE = 30
_TEAM_KEYS = ["regional_office", "manager"]


def compute_manager_significance(
    fact: DataFrame, false_discovery_rate: float = 0.05
) -> DataFrame:
    """Return the team mean, the mean of all other teams, a z-score and a `verdict` per team and metric.

    The metrics are win rate and, for won deals, close value and days to close. A team is `higher` or
    `lower` if its two-sided p-value passes the Benjamini-Hochberg procedure, applied per metric.
    """
    scored = _compute_z_scores(_aggregate_team_stats(fact)).withColumn(
        "p_value", _two_sided_p_value(F.col("z_score"))
    )
    is_tested = F.isnotnull("z_score").cast("long")
    ranked = apply_sliced_window(
        scored,
        ["metric"],
        ["p_value", *_TEAM_KEYS],
        running={"rank": is_tested},
        totals={"tests": is_tested},
    )
    significant = ranked.where(
        F.col("p_value") * F.col("tests") <= F.col("rank") * false_discovery_rate
    )
    # Safe to broadcast: one row per metric.
    thresholds = F.broadcast(
        significant.groupBy("metric").agg(F.max("p_value").alias("bar"))
    )
    verdict = """CASE WHEN z_score IS NULL THEN 'untested'
                      WHEN p_value <= bar THEN if(z_score > 0, 'higher', 'lower')
                      ELSE 'not_significant' END AS verdict"""
    stat_columns = ["value_count", "team_mean", "others_mean", "z_score"]
    return ranked.join(thresholds, "metric", "left").selectExpr(
        *_TEAM_KEYS, "metric", *stat_columns, verdict
    )


def _aggregate_team_stats(fact: DataFrame) -> DataFrame:
    """Compute the count, exact sum and sum of squared deviations from the team mean per team and metric."""
    metric_exprs = {
        "win_rate": F.col("is_won").cast("long") * 100,
        "close_value": if_won("close_value"),
        "days_to_close": if_won("days_to_close"),
    }
    unpivoted = fact.where(is_not_blank("manager")).select(
        *_TEAM_KEYS,
        explode_variants(
            {"metric": F.lit(name), "value": value}
            for name, value in metric_exprs.items()
        ),
    )
    agg_exprs = alias_columns(
        value_count=F.count("*"),
        value_sum=F.sum(F.col("value").cast("decimal(19,0)")),
        squares=F.var_pop("value") * F.count("*"),
    )
    return materialize(
        unpivoted.where("value IS NOT NULL")
        .groupBy(*_TEAM_KEYS, "metric")
        .agg(*agg_exprs)
    )


def _compute_z_scores(team_stats: DataFrame) -> DataFrame:
    """Add each team's z-score against all other teams. Both broadcast DataFrames have one row per metric."""
    totals = team_stats.groupBy("metric").agg(
        *alias_columns(all_count=F.sum("value_count"), all_sum=F.sum("value_sum"))
    )
    means = team_stats.join(F.broadcast(totals), "metric").selectExpr(
        "*",
        "all_count - value_count AS others",
        "double(value_sum) / value_count AS team_mean",
        "try_divide(double(all_sum - value_sum), all_count - value_count) AS others_mean",
    )
    sum_of_squares = (
        "sum(squares + value_count * pow(team_mean - double(all_sum) / all_count, 2))"
    )
    variances = means.groupBy("metric").agg(
        F.expr(f"try_divide({sum_of_squares}, sum(value_count) - 1) AS variance")
    )
    is_testable = F.expr(
        f"variance > 0 AND least(value_count, others) >= {MIN_SAMPLE_SIZE}"
    )
    z_score = F.expr(
        "(team_mean - others_mean) / sqrt(variance * (1 / value_count + 1 / others))"
    )
    return means.join(F.broadcast(variances), "metric").withColumn(
        "z_score", F.when(is_testable, z_score)
    )


def _two_sided_p_value(z_score: Column) -> Column:
    """Convert a z-score to a two-sided p-value.

    Spark has no normal CDF, so this uses a pandas UDF, which is cheap with only three rows per team.
    """

    @F.pandas_udf("double")
    def p_value_udf(z_scores: pd.Series) -> pd.Series:
        return (z_scores.abs() / math.sqrt(2)).map(math.erfc)

    return p_value_udf(z_score)
