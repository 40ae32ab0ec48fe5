"""Detection of accounts worked by multiple reps at the same time.

A sweep-line algorithm avoids a self-join on deals: start and end events are aggregated per rep and day,
and running sums count the active reps. Each window partition has one row per day, even for the largest account.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from winledger.functions.arithmetic import total
from winledger.functions.labels import is_open
from winledger.functions.text import filled_key
from winledger.operators.frames import explode_variants, alias_columns


def rep_overlap(deals: DataFrame) -> DataFrame:
    """Count each account's peak concurrent deals and the deals started while another rep was active on it."""
    account_window = Window.partitionBy("account_key").orderBy("day")
    account_days = (
        _daily_rep_deltas(_deal_interval_events(deals))
        .groupBy("account_key", "day")
        .agg(
            *alias_columns(
                starts=F.sum("starts"),
                new_reps=F.count_if("is_first_day"),
                running_deals=F.sum(F.sum("deal_step")).over(account_window),
                active_reps=F.sum(F.sum("rep_step")).over(account_window),
            )
        )
    )
    return account_days.groupBy("account_key").agg(
        *alias_columns(
            deals=F.sum("starts"),
            reps=F.sum("new_reps"),
            contested_deals=total("starts", F.col("active_reps") > 1),
            peak_running_deals=F.max("running_deals"),
        )
    )


def _deal_interval_events(deals: DataFrame) -> DataFrame:
    """Emit +1 on each deal's engage date and -1 the day after it closes. Open deals have no end event."""
    events = [
        {"day": F.col("engage_date"), "step": F.lit(1)},
        {"day": F.when(~is_open(), F.date_add("close_date", 1)), "step": F.lit(-1)},
    ]
    valid_deals = deals.filter(is_open() | (F.col("days_to_close") >= 0))
    key_columns = alias_columns(
        account_key=filled_key("account"), agent_key=filled_key("sales_agent")
    )
    return valid_deals.select(*key_columns, explode_variants(events)).dropna()


def _daily_rep_deltas(events: DataFrame) -> DataFrame:
    """Aggregate interval events by account, rep and day.

    `rep_step` is 1 on the day a rep becomes active on an account, and -1 the day after their last active deal closes.
    """
    rep_window = Window.partitionBy("account_key", "agent_key").orderBy("day")
    active_deals = F.sum("deal_step").over(rep_window)
    previous_active_deals = active_deals - F.col("deal_step")
    daily_deltas = events.groupBy("account_key", "agent_key", "day").agg(
        *alias_columns(deal_step=F.sum("step"), starts=F.count_if(F.col("step") > 0))
    )
    rep_step = (active_deals > 0).cast("int") - (previous_active_deals > 0).cast("int")
    return daily_deltas.withColumns(
        {"rep_step": rep_step, "is_first_day": F.row_number().over(rep_window) == 1}
    )
