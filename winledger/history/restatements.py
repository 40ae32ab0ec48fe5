"""Restatements of the revenue reported at each month end."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from winledger.functions.arithmetic import total
from winledger.functions.periods import month_start, utc_date
from winledger.history.changes import CHANGE_ORDER, DEAL_KEY
from winledger.operators.frames import explode_variants, alias_columns


def revenue_restatements(changes: DataFrame) -> DataFrame:
    """Compare each month's wins as known at month end with its final wins after all later changes."""
    retained_count = F.count("upheld_at")
    return (
        _states_by_month_of_arrival(changes)
        .select(explode_variants([_reported_win_columns(), _final_win_columns()]))
        .filter("close_month IS NOT NULL")
        .groupBy("close_month")
        .agg(
            *alias_columns(
                reported_deals=F.count("reported"),
                reported_revenue=total("reported"),
                final_deals=F.count("final"),
                final_revenue=total("final"),
                added_deals=F.count("final") - retained_count,
                removed_deals=F.count("reported") - retained_count,
                revalued_deals=F.expr("count_if(reported != upheld_at)"),
            )
        )
    )


def _states_by_month_of_arrival(changes: DataFrame) -> DataFrame:
    """Return each deal's `known` state from one arrival month to the next, along with its final state, `last`.

    Changes are pre-aggregated to one row per deal and month, which bounds the window size for skewed deals.
    """
    won_month = F.when(F.expr("is_won AND NOT is_deleted"), month_start("close_date"))
    state = F.struct(
        *CHANGE_ORDER,
        *alias_columns(won_in=won_month, value=F.coalesce("close_value", F.lit(0))),
    )
    running_window = Window.partitionBy(*DEAL_KEY).orderBy("known_from")
    unbounded_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    by_deal_month = changes.groupBy(
        *DEAL_KEY, month_start(utc_date("received_at")).alias("known_from")
    )
    return by_deal_month.agg(F.max(state).alias("latest")).select(
        "known_from",
        *alias_columns(
            known_until=F.lead("known_from").over(running_window),
            known=F.max("latest").over(running_window),
            last=F.max("latest").over(unbounded_window),
        ),
    )


def _reported_win_columns() -> dict[str, Column]:
    """Build the columns for reported wins: deals known to be won at the end of their close month.

    `upheld_at` is the deal's final value if it still counts as a win in that month.
    """
    known_state = F.col("known")
    final_state = F.col("last")
    known_until = F.col("known_until")
    was_reported = (known_state.won_in >= F.col("known_from")) & (
        known_until.isNull() | (known_state.won_in < known_until)
    )
    return {
        "close_month": F.when(was_reported, known_state.won_in),
        "reported": known_state.value,
        "upheld_at": F.when(
            final_state.won_in == known_state.won_in, final_state.value
        ),
        "final": F.lit(None),
    }


def _final_win_columns() -> dict[str, Column]:
    """Build the columns for final wins, using only each deal's last row to avoid double counting."""
    return {
        "close_month": F.when(F.isnull("known_until"), F.col("last.won_in")),
        "reported": F.lit(None),
        "upheld_at": F.lit(None),
        "final": F.col("last.value"),
    }
