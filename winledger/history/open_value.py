"""Open deal value over time, at list price."""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from winledger.functions.arithmetic import total
from winledger.functions.periods import month_start, quarter_start, utc_date, utc_day
from winledger.history.changes import apply_over_deal_timelines, is_open_after_change
from winledger.layers.fact import join_dimension
from winledger.operators.frames import explode_variants, alias_columns
from winledger.operators.ordering import OrderedGroups

# Days from the Unix epoch to 1970-01-05, the Monday with index 0.
_FIRST_MONDAY = 4


def weekly_snapshots(
    changes: DataFrame, products: DataFrame, sales_teams: DataFrame
) -> DataFrame:
    """Compute open deal count and value as of each Monday at 00:00 UTC, by office and stage.

    To avoid exploding deals into one row per week, each deal state emits a positive delta on the first
    Monday it is valid and a negative delta on the first Monday it is not. Running totals give the snapshots.
    """
    next_monday = _next_monday_index(utc_day("changed_at"))
    end_monday = changes.agg(F.max(next_monday)).scalar()
    columns = ["sales_agent", "product", "deal_stage", "expected_close_date"]
    add_interval_end = partial(
        OrderedGroups.window, following={"superseded": F.col("since")}
    )
    open_states = (
        apply_over_deal_timelines(
            changes,
            [
                *columns,
                *alias_columns(is_open=is_open_after_change(), since=next_monday),
            ],
            add_interval_end,
        )
        .withColumn("until", F.coalesce("superseded", end_monday))
        .filter("is_open AND since < until")
    )
    enriched_states = join_dimension(
        join_dimension(open_states, "products", products), "sales_teams", sales_teams
    )

    group_keys = ["regional_office", "deal_stage"]
    metric_columns = ["open_deals", "open_value", "due_in_quarter_value"]
    weekly_window = Window.partitionBy(*group_keys).orderBy("monday")
    running_totals = (
        enriched_states.select(*group_keys, explode_variants(_snapshot_deltas()))
        .filter("monday IS NOT NULL")
        .groupBy(*group_keys, "monday")
        .agg(
            *[
                F.sum(total(metric)).over(weekly_window).alias(metric)
                for metric in metric_columns
            ]
        )
        .withColumn("next_step", F.lead("monday").over(weekly_window))
    )
    snapshots = running_totals.filter("open_deals > 0").selectExpr(
        "*", "explode(sequence(monday, next_step - 1)) AS shown"
    )
    return snapshots.selectExpr(
        f"date_from_unix_date(shown * 7 + {_FIRST_MONDAY}) AS snapshot_date",
        *group_keys,
        *metric_columns,
    )


def monthly_waterfall(changes: DataFrame, products: DataFrame) -> DataFrame:
    """Compute monthly opening and closing pipeline value, with amounts added, repriced, won, lost and deleted."""
    outcome = F.expr(
        "CASE WHEN is_deleted THEN 'deleted' WHEN is_won THEN 'won' WHEN is_lost THEN 'lost' END"
    )
    value = F.when(is_open_after_change(), F.coalesce("list_price", F.lit(0)))
    add_previous_value = partial(
        OrderedGroups.window, previous={"before": F.struct("value")}
    )
    value_changes = apply_over_deal_timelines(
        join_dimension(changes, "products", products),
        alias_columns(fate=outcome, value=value),
        add_previous_value,
    )

    new_value = F.col("value")
    old_value = F.col("before.value")
    components = {
        "added_value": total(new_value, old_value.isNull()),
        "repriced_value": total(new_value - old_value),
        **{
            f"{status}_value": total(old_value, F.col("fate") == status)
            for status in ("won", "lost", "deleted")
        },
    }
    monthly_totals = value_changes.groupBy(
        month_start(utc_date("changed_at")).alias("month_start")
    ).agg(*alias_columns(**components, net=total(new_value) - total(old_value)))
    # An unpartitioned window is safe here: there is only one row per calendar month.
    closing_value = F.sum("net").over(Window.orderBy("month_start"))
    return monthly_totals.select(
        "month_start",
        (closing_value - F.col("net")).alias("opening_value"),
        *components,
        closing_value.alias("closing_value"),
    )


def _next_monday_index(epoch_day: Column) -> Column:
    return (F.floor((epoch_day - _FIRST_MONDAY) / 7) + 1).cast("int")


def _snapshot_deltas() -> list[dict[str, Column]]:
    """Build deltas for the Mondays when a deal state starts and stops counting as open and as due in the quarter."""
    valid_from = F.col("since")
    valid_to = F.col("until")
    price = F.col("list_price")
    zero = F.lit(0)
    due_quarter = quarter_start("expected_close_date")
    due_from = F.greatest(valid_from, _next_monday_index(F.unix_date(due_quarter) - 1))
    due_to = F.least(
        valid_to, _next_monday_index(F.unix_date(F.add_months(due_quarter, 3)) - 1)
    )
    has_due_interval = due_quarter.isNotNull() & (due_from < due_to)
    deltas = [
        (valid_from, F.lit(1), price, zero),
        (valid_to, F.lit(-1), -price, zero),
        (F.when(has_due_interval, due_from), zero, zero, price),
        (F.when(has_due_interval, due_to), zero, zero, -price),
    ]
    return [
        dict(zip(("monday", "open_deals", "open_value", "due_in_quarter_value"), delta))
        for delta in deltas
    ]
