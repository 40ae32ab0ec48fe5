"""Performance reports by regional office and manager.

Window functions in this module run on pre-aggregated data with one row per office and calendar period.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from winledger.functions import metrics
from winledger.functions.arithmetic import (
    to_decimal_tenths,
    percent_change,
    ratio,
    rounded_decimal,
    rounded_percent,
    rounded_ratio,
    total,
)
from winledger.functions.periods import (
    month_number,
    month_start,
    quarter_label,
    quarter_start,
)
from winledger.functions.text import (
    filled_key,
    format_currency,
    is_not_blank,
    match_key,
)
from winledger.layers.fact import join_dimension
from winledger.operators.frames import alias_columns

_OFFICE_RATE_COLUMNS = [
    "deal_close_quarter",
    "regional_office",
    "total_deals",
    "win_rate_pct",
]
_DEALS_PER_TASK = 100_000


def compute_win_rate_by_manager(fact: DataFrame) -> DataFrame:
    """Compute volume, win rate, value and days to close by office and manager, with amounts formatted as currency.

    Results are sorted by descending `total_revenue`, which here includes all deals, not just won deals.
    """
    won_value = metrics.if_won("close_value")
    return (
        fact.groupBy("regional_office", "manager")
        .agg(
            *alias_columns(
                total_deals=metrics.deal_count(),
                won_deals=metrics.won_count(),
                win_rate_pct=metrics.win_rate(),
                total_revenue=F.sum("close_value"),
                avg_won_deal_value=rounded_decimal(
                    F.sum(won_value), F.count(won_value), 0
                ),
                avg_days_to_close=metrics.average_days_to_win(),
            )
        )
        .orderBy(F.desc_nulls_last("total_revenue"), "regional_office", "manager")
        .withColumns(
            {
                name: format_currency(name)
                for name in ("total_revenue", "avg_won_deal_value")
            }
        )
    )


def rank_offices_by_quarter(quarterly: DataFrame) -> DataFrame:
    """Rank offices by win rate within each quarter and compare them with the quarter's unweighted mean."""
    quarter_window = Window.partitionBy("deal_close_quarter")
    rate = to_decimal_tenths(F.col("win_rate_pct"))
    rate_sum = F.sum(rate).over(quarter_window)
    office_count = F.count("*").over(quarter_window)
    return quarterly.select(
        *_OFFICE_RATE_COLUMNS,
        *alias_columns(
            avg_win_rate_for_quarter=rounded_ratio(rate_sum, office_count, 1),
            variance_from_quarter_avg=rounded_ratio(
                rate * office_count - rate_sum, office_count, 1
            ),
            rank_in_quarter=_rank_in_quarter("win_rate_pct"),
        ),
    ).orderBy(
        "deal_close_quarter", "rank_in_quarter", F.asc_nulls_last("regional_office")
    )


def compute_win_rate_volatility(ranking: DataFrame) -> DataFrame:
    """Compute each office's win rate deviation range and best and worst quarters from `rank_offices_by_quarter`."""
    deviation = to_decimal_tenths(F.col("variance_from_quarter_avg"))
    quarter = F.col("deal_close_quarter")
    return ranking.groupBy("regional_office").agg(
        *alias_columns(
            quarters=F.count("*"),
            min_deviation=F.min(deviation).cast("double"),
            max_deviation=F.max(deviation).cast("double"),
            swing=(F.max(deviation) - F.min(deviation)).cast("double"),
            worst_quarter=F.min_by(quarter, F.struct(deviation, quarter)),
            best_quarter=F.min_by(quarter, F.struct(-deviation, quarter)),
        )
    )


def compare_volume_and_win_rate(quarterly: DataFrame) -> DataFrame:
    """Compare each office's volume and win rate ranks. A positive `rank_gap` means it ranks better on volume."""
    ranks = alias_columns(
        volume_rank=_rank_in_quarter("total_deals"),
        win_rate_rank=_rank_in_quarter("win_rate_pct"),
    )
    return quarterly.select(*_OFFICE_RATE_COLUMNS, *ranks).selectExpr(
        "*", "win_rate_rank - volume_rank AS rank_gap"
    )


def win_rate_trend(
    quarterly: DataFrame, excluded_quarters: Sequence[str] = ()
) -> DataFrame:
    """Compute the company-wide win rate per quarter from total deal counts rather than averaging office rates."""
    total_deals = F.sum("total_deals")
    won_deals = F.sum("won_deals")
    return (
        quarterly.filter(~F.col("deal_close_quarter").isin(list(excluded_quarters)))
        .groupBy("deal_close_quarter")
        .agg(
            *alias_columns(
                total_deals=total_deals,
                won_deals=won_deals,
                win_rate_pct=rounded_percent(won_deals, total_deals),
            )
        )
        .orderBy("deal_close_quarter")
    )


def win_rate_anomalies(
    quarterly: DataFrame, min_diff_points: float = 10, min_z_score: float = 4
) -> DataFrame:
    """Compare each quarter's win rate with the pooled rate of all other quarters to detect incomplete data.

    A quarter is flagged if both its absolute percentage-point difference and absolute z-score meet the thresholds.
    """
    # The window is unpartitioned, but its input has only one row per calendar quarter.
    wins = F.col("won_deals")
    deals = F.col("total_deals")
    global_window = Window.partitionBy()
    baseline_rate = ratio(
        F.sum(wins).over(global_window) - wins, F.sum(deals).over(global_window) - deals
    )
    rate_diff = wins / deals - baseline_rate
    z_score = ratio(rate_diff, F.sqrt(baseline_rate * (1 - baseline_rate) / deals))
    is_anomaly = (F.abs(100 * rate_diff) >= min_diff_points) & (
        F.abs(z_score) >= min_z_score
    )
    metric_cols = alias_columns(
        excess_points=100 * rate_diff,
        deviations=z_score,
        is_suspect=is_anomaly.eqNullSafe(True),
    )
    return (
        win_rate_trend(quarterly)
        .select("*", *metric_cols)
        .orderBy("deal_close_quarter")
    )


def compute_revenue_trend(fact: DataFrame) -> DataFrame:
    """Compute monthly won revenue per office, with quarter-to-date, trailing 12-month and year-over-year metrics."""
    monthly = (
        fact.filter("is_won AND close_date IS NOT NULL")
        .groupBy("regional_office", month_start("close_date").alias("close_month"))
        .agg(*alias_columns(won_deals=F.count("*"), revenue=total("close_value")))
    )
    month_window = Window.partitionBy("regional_office").orderBy(
        month_number("close_month")
    )
    quarter_window = Window.partitionBy(
        "regional_office", quarter_start("close_month")
    ).orderBy("close_month")
    prior_year_revenue = F.coalesce(
        F.sum("revenue").over(month_window.rangeBetween(-12, -12)), F.lit(0)
    )
    return monthly.select(
        "*",
        *alias_columns(
            quarter_to_date=F.sum("revenue").over(quarter_window),
            trailing_12_months=F.sum("revenue").over(month_window.rangeBetween(-11, 0)),
            prior_year_revenue=prior_year_revenue,
            yoy_growth_pct=percent_change(F.col("revenue"), prior_year_revenue),
        ),
    )


def org_drilldown(fact: DataFrame) -> DataFrame:
    """Roll up totals at company, office, manager and rep level, per close quarter and for all time.

    Deals are pre-aggregated by rep, quarter and account before being expanded into eight grouping sets.
    A task holds all its expanded rows at once, so the partition count scales with the number of deals.
    Distinct account counts are exact. Spark distributes them across tasks by account, even at company level.
    """
    levels = {
        "company": None,
        "office": "regional_office",
        "manager": "manager",
        "rep": "sales_agent",
    }
    hierarchy_cols = [column for column in levels.values() if column]
    pre_aggregated = fact.groupBy(
        *hierarchy_cols,
        F.coalesce("deal_close_quarter", F.lit("undated")).alias("quarter"),
        filled_key("account").alias("account_key"),
    ).agg(
        *alias_columns(
            deals=metrics.deal_count(),
            wins=metrics.won_count(),
            revenue=metrics.won_revenue(),
        )
    )
    num_partitions = max(
        math.ceil(fact.count() / _DEALS_PER_TASK),
        fact.sparkSession.sparkContext.defaultParallelism,
    )
    pre_aggregated = pre_aggregated.repartition(
        num_partitions, *hierarchy_cols, "account_key"
    )
    grouping_sets = [
        hierarchy_cols[:depth] + period
        for depth in range(len(levels))
        for period in ([], ["quarter"])
    ]
    depth = len(hierarchy_cols) - F.bit_count(F.shiftright(F.grouping_id(), 1))
    totals = pre_aggregated.groupingSets(grouping_sets, *hierarchy_cols, "quarter").agg(
        *alias_columns(
            org_level=F.get(F.lit(list(levels)), depth),
            total_deals=F.sum("deals"),
            won_deals=F.sum("wins"),
            won_revenue=F.sum("revenue"),
            accounts=F.count_distinct("account_key"),
            win_rate_pct=rounded_percent(F.sum("wins"), F.sum("deals")),
        )
    )
    metric_cols = [
        "total_deals",
        "won_deals",
        "won_revenue",
        "accounts",
        "win_rate_pct",
    ]
    return totals.selectExpr(
        "org_level", *hierarchy_cols, "coalesce(quarter, 'all') AS period", *metric_cols
    )


def compute_rep_turnover(deals: DataFrame, sales_teams: DataFrame) -> DataFrame:
    """Count active, first-seen and last-seen reps per office and quarter, plus the last-seen reps' open deals."""
    reps = (
        deals.filter(is_not_blank("sales_agent"))
        .groupBy(match_key("sales_agent").alias("agent_key"))
        .agg(
            *alias_columns(
                quarters=F.collect_set(quarter_start("engage_date")),
                open_deals=metrics.open_count(),
            )
        )
    )
    rep_quarters = join_dimension(reps, "sales_teams", sales_teams).selectExpr(
        "*", "explode(quarters) AS quarter"
    )
    is_last_quarter = F.col("quarter") == F.array_max("quarters")
    return rep_quarters.groupBy(
        "regional_office", quarter_label("quarter").alias("active_quarter")
    ).agg(
        *alias_columns(
            active_reps=F.count("*"),
            first_seen_reps=F.count_if(F.col("quarter") == F.array_min("quarters")),
            last_seen_reps=F.count_if(is_last_quarter),
            open_deals_left=total("open_deals", is_last_quarter),
        )
    )


def _rank_in_quarter(column: str) -> Column:
    return (
        F.rank()
        .over(Window.partitionBy("deal_close_quarter").orderBy(F.desc(column)))
        .cast("bigint")
    )
