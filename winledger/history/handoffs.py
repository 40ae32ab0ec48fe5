"""Outcomes of deals handed off between reps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winledger.functions.arithmetic import rounded_percent
from winledger.functions.labels import LOST, WON
from winledger.functions.text import filled_key
from winledger.history.changes import CHANGE_ORDER, DEAL_KEY, apply_over_deal_timelines
from winledger.layers.fact import select_dimension_attributes
from winledger.operators.frames import alias_columns
from winledger.operators.joins import lookup_join
from winledger.operators.ordering import OrderedGroups
from winledger.storage.scratch import materialize


def handoff_outcomes(changes: DataFrame, sales_teams: DataFrame) -> DataFrame:
    """Compare counts and win rates of deals with and without a handoff, by originating office.

    Only reps in `sales_teams` count, so a misspelled name is not mistaken for a handoff. The win rate
    covers deals whose latest state is closed.
    """
    reps = select_dimension_attributes("sales_teams", sales_teams).select(
        "agent_key", F.struct("agent_key", "regional_office").alias("rep")
    )
    stage = F.when(~F.col("is_deleted"), F.col("deal_stage"))
    keyed_changes = changes.select(
        *DEAL_KEY,
        *CHANGE_ORDER,
        *alias_columns(stage=stage, agent_key=filled_key("sales_agent"))
    )
    deals = apply_over_deal_timelines(
        materialize(lookup_join(keyed_changes, reps, ["agent_key"])),
        ["stage", "rep"],
        _summarize_deal_handoffs,
    )

    won_count = F.count_if(F.col("stage") == WON)
    closed_count = F.count_if(F.col("stage").isin(WON, LOST))
    return (
        deals.filter("first_rep IS NOT NULL")
        .groupBy("first_rep.regional_office", F.expr("handoffs > 0 AS changed_rep"))
        .agg(
            *alias_columns(
                deals=F.count("*"),
                handoffs=F.sum("handoffs"),
                office_moves=F.sum("office_moves"),
                closed_deals=closed_count,
                won_deals=won_count,
                win_rate_pct=rounded_percent(won_count, closed_count),
            )
        )
    )


def _summarize_deal_handoffs(timelines: OrderedGroups, saves: DataFrame) -> DataFrame:
    rep = F.col("rep")
    previous_rep = F.col("earlier_rep")
    sort_key = F.struct(*CHANGE_ORDER)
    is_handoff = rep.agent_key != previous_rep.agent_key
    return (
        timelines.window(saves, previous={"earlier_rep": rep})
        .groupBy(*DEAL_KEY)
        .agg(
            *alias_columns(
                first_rep=F.min_by(rep, F.when(rep.isNotNull(), sort_key)),
                stage=F.max_by("stage", sort_key),
                handoffs=F.count_if(is_handoff),
                office_moves=F.count_if(
                    is_handoff
                    & ~rep.regional_office.eqNullSafe(previous_rep.regional_office)
                ),
            )
        )
    )
