"""Performance reports for sales reps and their teams."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from winledger.functions import labels, metrics
from winledger.functions.arithmetic import (
    to_decimal_tenths,
    rounded_mean,
    rounded_percentile,
)
from winledger.functions.periods import quarter_number
from winledger.functions.text import match_key
from winledger.operators.frames import alias_columns
from winledger.operators.joins import lookup_join
from winledger.operators.percentiles import compute_exact_percentiles
from winledger.storage.scratch import materialize


def closing_speed_distribution(scorecard: DataFrame) -> DataFrame:
    """Return the rep count and days-to-close statistics per closing speed category, fastest first."""
    days = F.col("avg_days_to_close")
    agg_exprs = alias_columns(
        rep_count=F.count("*"),
        avg_days=rounded_mean(to_decimal_tenths(days), 1),
        min_days=F.min(days),
        max_days=F.max(days),
    )
    return (
        scorecard.groupBy("closing_speed")
        .agg(*agg_exprs)
        .orderBy(F.asc_nulls_last("avg_days"))
    )


def g4g_distribution(scorecard: DataFrame) -> DataFrame:
    """Return the rep count, mean win rate and mean revenue per G4G status, most common status first."""
    agg_exprs = alias_columns(
        rep_count=F.count("*"),
        avg_win_rate=rounded_mean(to_decimal_tenths(F.col("win_rate_pct")), 1),
        avg_revenue=rounded_mean(F.col("total_revenue"), 0),
    )
    return (
        scorecard.groupBy("g4g_status")
        .agg(*agg_exprs)
        .orderBy(F.desc("rep_count"), "g4g_status")
    )


def get_top_reps_by_open_value(reps: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` reps by open pipeline value at list price, breaking ties by name."""
    return (
        reps.filter("open_deals > 0")
        .select("sales_agent", "open_deals", "open_value", "avg_order_value")
        .orderBy(F.desc_nulls_last("open_value"), F.asc_nulls_last("sales_agent"))
        .limit(k)
    )


def g4g_heatmap(fact: DataFrame) -> DataFrame:
    """Return each rep's quarterly status relative to peers, prior-quarter status and Red streak length."""
    rep_quarters = materialize(
        fact.filter("close_date IS NOT NULL")
        .groupBy(
            "sales_agent",
            "deal_close_quarter",
            "manager",
            quarter_number("close_date").alias("quarter"),
        )
        .agg(
            *alias_columns(
                total_deals=metrics.deal_count(), win_rate_pct=metrics.win_rate()
            )
        )
    )
    win_rate = F.col("win_rate_pct")
    quarter = F.col("quarter")
    status = F.col("g4g_status")
    thresholds = rep_quarters.groupBy(quarter).agg(
        *alias_columns(
            p50=rounded_percentile(win_rate, 50), p75=rounded_percentile(win_rate, 75)
        )
    )
    # Safe to broadcast: four-digit years allow at most 40,000 quarters.
    rated = rep_quarters.join(F.broadcast(thresholds), "quarter")
    rated = rated.withColumn(
        "g4g_status", labels.g4g_status(win_rate, F.col("p50"), F.col("p75"))
    )

    rep_window = Window.partitionBy("sales_agent").orderBy(quarter)
    previous = F.when(
        F.lag(quarter).over(rep_window) == quarter - 1, F.lag(status).over(rep_window)
    )
    streak_start = F.max(
        F.when(~F.col("previous_status").eqNullSafe("Red"), quarter)
    ).over(rep_window)
    streak = (
        F.when(status == "Red", quarter - streak_start + 1).otherwise(0).cast("bigint")
    )
    return (
        rated.withColumn("previous_status", previous)
        .withColumn("red_streak", streak)
        .drop("quarter", "p50", "p75")
    )


def manager_discounting(fact: DataFrame) -> DataFrame:
    """Summarize the drivers of won deal size per team: account size, list price and discounting.

    `value_index` is the team's revenue divided by the expected revenue at each product's average
    close value; 1 is the baseline.
    """
    team_keys = ["regional_office", "manager"]
    won_deals = materialize(
        fact.filter("is_won AND close_value > 0 AND list_price > 0").select(
            *team_keys,
            match_key("product").alias("product_key"),
            "close_value",
            "list_price",
            "employees"
        )
    )
    # Materialize so Spark knows the table is small and can join it without shuffling the won deals.
    product_averages = materialize(
        won_deals.groupBy("product_key").agg(
            F.avg("close_value").alias("typical_value")
        )
    )
    price_stats = (
        lookup_join(won_deals, product_averages, ["product_key"])
        .groupBy(*team_keys)
        .agg(
            *alias_columns(
                won_deals=F.count("*"),
                avg_deal_value=F.avg("close_value"),
                avg_list_price=F.avg("list_price"),
                below_list_share=F.expr(
                    "count_if(close_value < list_price) / count(*)"
                ),
                value_index=F.sum("close_value") / F.sum("typical_value"),
            )
        )
    )
    account_sizes = compute_exact_percentiles(
        won_deals, team_keys, "employees", {"median_employees": 50}
    )
    return lookup_join(price_stats, account_sizes, team_keys, nulls_match=True).select(
        *price_stats.columns[:-1], "median_employees", "value_index"
    )
