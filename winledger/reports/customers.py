"""Customer revenue and retention reports, keyed by account match key even if it has no dimension row.

Deals are aggregated by customer and calendar period before any window is applied, so even the
largest customer contributes only one row per period, which limits skew.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from winledger.functions.arithmetic import ratio, total
from winledger.functions.periods import (
    month_start,
    quarter_label,
    quarter_number,
    quarter_start,
)
from winledger.functions.text import filled_key, is_not_blank, match_key
from winledger.operators.frames import alias_columns
from winledger.operators.ordering import apply_sliced_window


def compute_new_vs_expansion(deals: DataFrame) -> DataFrame:
    """Split monthly won revenue into new (first purchase date), expansion (later) and unattributed (no account)."""
    daily_purchases = (
        deals.filter("is_won AND close_date IS NOT NULL")
        .groupBy(filled_key("account").alias("account_key"), "close_date")
        .agg(*alias_columns(won_deals=F.count("*"), revenue=total("close_value")))
    )
    is_first = F.col("close_date") == F.min("close_date").over(
        Window.partitionBy("account_key")
    )
    revenue_type = (
        F.when(F.isnull("account_key"), "unattributed")
        .when(is_first, "new")
        .otherwise("expansion")
    )
    classified = daily_purchases.withColumns(
        {"close_month": month_start("close_date"), "revenue_type": revenue_type}
    )
    monthly = classified.groupBy("close_month", "revenue_type").agg(
        *alias_columns(
            won_deals=F.sum("won_deals"),
            customers=F.count_distinct("account_key"),
            revenue=F.sum("revenue"),
        )
    )
    month_revenue = F.sum("revenue").over(Window.partitionBy("close_month"))
    return monthly.withColumn("share_of_month", ratio("revenue", month_revenue))


def compute_cohort_retention(deals: DataFrame) -> DataFrame:
    """Compute quarterly retention and revenue for customer cohorts defined by first-purchase quarter."""
    purchases = (
        deals.filter(
            F.expr("is_won AND close_date IS NOT NULL") & is_not_blank("account")
        )
        .groupBy(
            *alias_columns(
                account_key=match_key("account"), quarter=quarter_start("close_date")
            )
        )
        .agg(total("close_value").alias("revenue"))
        .withColumn("cohort", F.min("quarter").over(Window.partitionBy("account_key")))
    )
    quarter_offset = (quarter_number("quarter") - quarter_number("cohort")).cast(
        "bigint"
    )
    cohort_metrics = purchases.groupBy(
        *alias_columns(
            cohort_quarter=quarter_label("cohort"), quarters_since=quarter_offset
        )
    ).agg(*alias_columns(buying_customers=F.count("*"), revenue=F.sum("revenue")))
    cohort_size = F.first("buying_customers").over(
        Window.partitionBy("cohort_quarter").orderBy("quarters_since")
    )
    return cohort_metrics.select(
        "cohort_quarter",
        "quarters_since",
        cohort_size.alias("cohort_size"),
        "buying_customers",
        ratio("buying_customers", cohort_size).alias("retention"),
        "revenue",
    )


def aggregate_wins_by_account(deals: DataFrame) -> DataFrame:
    """Aggregate won deal count and revenue by account key."""
    return (
        deals.filter("is_won")
        .groupBy(match_key("account").alias("account_key"))
        .agg(*alias_columns(won_deals=F.count("*"), revenue=total("close_value")))
    )


def compute_revenue_concentration(deals: DataFrame) -> DataFrame:
    """Rank all customers by won revenue, with cumulative revenue and share."""
    revenue = F.col("revenue")
    ranked = apply_sliced_window(
        aggregate_wins_by_account(deals.filter(is_not_blank("account"))).withColumn(
            "largest_first", F.bitwise_not(revenue)
        ),
        keys=[],
        order=["largest_first", "account_key"],
        running={"revenue_rank": F.lit(1), "cumulative_revenue": revenue},
        totals={"all_revenue": revenue},
    )
    shares = ranked.withColumn(
        "cumulative_share", ratio("cumulative_revenue", "all_revenue")
    )
    return shares.drop("largest_first", "all_revenue")
