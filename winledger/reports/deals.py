"""Deal reports by stage, creation quarter, segment, size, sales cycle and age."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from winledger.functions import metrics
from winledger.functions.arithmetic import rounded_mean, total
from winledger.functions.labels import is_open
from winledger.functions.periods import quarter_label
from winledger.operators.frames import alias_columns


def stage_summary(deals: DataFrame) -> DataFrame:
    """Summarize counts, value and days to close by normalized stage, to verify that stages match outcome flags."""
    agg_exprs = alias_columns(
        total_deals=metrics.deal_count(),
        total_revenue=F.sum("close_value"),
        avg_deal_value=rounded_mean(F.col("close_value"), 2),
        avg_days_to_close=rounded_mean(F.col("days_to_close"), 1),
        won_count=metrics.won_count(),
        lost_count=metrics.lost_count(),
    )
    return (
        deals.groupBy("deal_stage")
        .agg(*agg_exprs)
        .orderBy(F.desc("total_deals"), "deal_stage")
    )


def compute_pipeline_generation(fact: DataFrame) -> DataFrame:
    """Sum new pipeline value by engagement quarter, using list price for open deals and close value otherwise."""
    amount = F.when(is_open(), F.col("list_price")).otherwise(F.col("close_value"))
    agg_exprs = alias_columns(
        deals_created=F.count("*"),
        unvalued_deals=F.count_if(amount.isNull()),
        created_value=F.sum(amount),
    )
    engaged_deals = fact.filter("engage_date IS NOT NULL")
    return engaged_deals.groupBy(
        quarter_label("engage_date").alias("created_quarter")
    ).agg(*agg_exprs)


def compute_order_value_by_segment(
    fact: DataFrame, segment: str = "sector"
) -> DataFrame:
    """Compute deal count, win count and average order value, grouped by the `segment` column."""
    return fact.groupBy(segment).agg(
        *alias_columns(
            total_deals=metrics.deal_count(),
            won_deals=metrics.won_count(),
            avg_order_value=metrics.average_order_value(),
        )
    )


def compute_size_cycle_mix(fact: DataFrame) -> DataFrame:
    """Break down each product series' won deals by deal size and sales cycle."""
    mix = (
        fact.filter("is_won")
        .groupBy("series", "deal_size_category", "sales_cycle_category")
        .agg(
            *alias_columns(
                won_deals=F.count("*"),
                undated_deals=F.count_if(F.isnull("days_to_close")),
                revenue=total("close_value"),
            )
        )
    )
    series_wins = F.sum("won_deals").over(Window.partitionBy("series"))
    return mix.withColumn("share_of_series_deals", F.col("won_deals") / series_wins)


def time_to_close_curve(fact: DataFrame, as_of: date) -> DataFrame:
    """Compute a Kaplan-Meier survival curve per product series: the share of deals still open at each age.

    Mean days to close covers only closed deals, so it is biased low for slow series. Here, open deals
    are right-censored at their age on `as_of`. Each window partition has one row per age in days.
    """
    age = F.when(is_open(), F.datediff(F.lit(as_of), "engage_date")).otherwise(
        F.col("days_to_close")
    )
    age_counts = (
        fact.filter((F.col("engage_date") <= as_of) & (age >= 0))
        .groupBy("series", age.alias("age_days"))
        .agg(*alias_columns(deals=F.count("*"), closed_deals=F.count_if(~is_open())))
    )
    series_window = Window.partitionBy("series")
    at_risk = F.sum("deals").over(series_window.orderBy(F.desc("age_days")))
    survival_probability = F.product(F.expr("1 - closed_deals / at_risk")).over(
        series_window.orderBy("age_days")
    )
    risk_table = age_counts.select(
        "series", "age_days", at_risk.alias("at_risk"), "closed_deals"
    ).filter("closed_deals > 0")
    return risk_table.withColumn("still_open_share", survival_probability)
