"""Aggregate tables for dashboards: quarterly metrics and the rep scorecard."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from winledger.functions import labels, metrics
from winledger.functions.arithmetic import (
    to_decimal_tenths,
    rounded_mean,
    rounded_percentile,
)
from winledger.operators.frames import alias_columns
from winledger.storage.scratch import materialize


def quarterly_metrics(fact: DataFrame) -> DataFrame:
    """Aggregate deal volume, win rate, revenue, days to close and size mix by close quarter and office.

    Deals without a close date are excluded, so these win rates are higher than the per-rep win rates.
    """
    size_category = F.col("deal_size_category")
    return (
        fact.filter("close_date IS NOT NULL")
        .groupBy("deal_close_quarter", "regional_office")
        .agg(
            *_outcome_metrics(),
            *alias_columns(
                total_deal_value=F.sum("close_value"),
                avg_order_value=metrics.average_order_value(),
                avg_days_to_close_won=metrics.average_days_to_win(),
                large_deals=F.count_if(size_category == "Large"),
                medium_deals=F.count_if(size_category == "Medium"),
                small_deals=F.count_if(size_category == "Small"),
            ),
        )
    )


def rep_results(fact: DataFrame) -> DataFrame:
    """Aggregate metrics over all of each rep's deals, including `open_value` if `fact` has list prices."""
    averages = alias_columns(
        avg_order_value=metrics.average_order_value(),
        avg_days_to_close=metrics.average_days_to_win(),
    )
    open_value = (
        alias_columns(open_value=metrics.open_value())
        if "list_price" in fact.columns
        else []
    )
    return fact.groupBy("sales_agent", "manager", "regional_office").agg(
        *_outcome_metrics(), *averages, *open_value
    )


def peer_thresholds(rep_metrics: DataFrame) -> DataFrame:
    """Compute one row of percentile thresholds and means from rounded rep metrics, weighting reps equally.

    A rep with no wins is excluded from the days-to-close statistics but counts with a win rate of 0.
    """
    avg_days = F.col("avg_days_to_close")
    win_rate = F.col("win_rate_pct")
    return rep_metrics.agg(
        *alias_columns(
            reps=F.count("*"),
            timed_reps=F.count(avg_days),
            p25_days=rounded_percentile(avg_days, 25),
            p75_days=rounded_percentile(avg_days, 75),
            p90_days=rounded_percentile(avg_days, 90),
            mean_days=rounded_mean(to_decimal_tenths(avg_days), 1),
            p50_win_rate=rounded_percentile(win_rate, 50),
            p75_win_rate=rounded_percentile(win_rate, 75),
            mean_win_rate=rounded_mean(to_decimal_tenths(win_rate), 1),
        )
    )


def rep_scorecard(fact: DataFrame) -> DataFrame:
    """Return `rep_results` with each rep classified against the percentiles of all reps.

    The fact table is scanned once; the thresholds are added to every row through a scalar subquery.
    """
    rep_metrics = materialize(rep_results(fact))
    thresholds = F.col("peers")
    return rep_metrics.withColumn(
        "peers", peer_thresholds(rep_metrics).select(F.struct("*")).scalar()
    ).select(
        *rep_metrics.columns,
        *alias_columns(
            threshold_fast_closer=thresholds.p25_days,
            threshold_slow_closer=thresholds.p75_days,
            threshold_needs_coaching=thresholds.p90_days,
            threshold_mean_days=thresholds.mean_days,
            g4g_status=labels.g4g_status(
                F.col("win_rate_pct"), thresholds.p50_win_rate, thresholds.p75_win_rate
            ),
            closing_speed=labels.closing_speed(
                F.col("avg_days_to_close"),
                thresholds.p25_days,
                thresholds.p75_days,
                thresholds.p90_days,
            ),
        ),
    )


def _outcome_metrics() -> list[Column]:
    return alias_columns(
        total_deals=metrics.deal_count(),
        won_deals=metrics.won_count(),
        lost_deals=metrics.lost_count(),
        open_deals=metrics.open_count(),
        win_rate_pct=metrics.win_rate(),
        total_revenue=metrics.known_revenue(),
    )
