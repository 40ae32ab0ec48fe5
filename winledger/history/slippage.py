"""Slippage in deals' expected close dates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winledger.functions.periods import quarter_start
from winledger.history.changes import (
    CHANGE_ORDER,
    DEAL_KEY,
    apply_over_deal_timelines,
    is_open_after_change,
)
from winledger.operators.frames import alias_columns
from winledger.operators.ordering import OrderedGroups


def close_date_slippage(changes: DataFrame) -> DataFrame:
    """Compute push count, net days slipped and quarter slips for each deal pushed out at least once.

    Only estimates made while the deal was open count. Rep and stage come from its latest non-deleted change.
    """
    estimate = F.when(is_open_after_change(), F.col("expected_close_date")).alias(
        "estimate"
    )
    return apply_over_deal_timelines(
        changes.filter("NOT is_deleted"),
        ["sales_agent", "deal_stage", estimate],
        _summarize_deal_slippage,
    )


def _summarize_deal_slippage(timelines: OrderedGroups, rows: DataFrame) -> DataFrame:
    estimate = F.col("estimate")
    previous_estimate = F.col("earlier_estimate")
    sort_key = F.struct(*CHANGE_ORDER)
    estimate_sort_key = F.when(estimate.isNotNull(), sort_key)
    return (
        timelines.window(rows, previous={"earlier_estimate": estimate})
        .groupBy(*DEAL_KEY)
        .agg(
            *alias_columns(
                sales_agent=F.max_by("sales_agent", sort_key),
                deal_stage=F.max_by("deal_stage", sort_key),
                pushes=F.count_if(estimate > previous_estimate),
                pulls=F.count_if(estimate < previous_estimate),
                quarter_slips=F.count_if(
                    quarter_start(estimate) > quarter_start(previous_estimate)
                ),
                first_expected=F.min_by(estimate, estimate_sort_key),
                last_expected=F.max_by(estimate, estimate_sort_key),
            )
        )
        .filter("pushes > 0")
        .selectExpr(
            "*", "bigint(datediff(last_expected, first_expected)) AS net_slip_days"
        )
    )
