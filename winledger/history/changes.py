"""Per-deal change ordering, shared by every job that reads the change feed."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from winledger.operators.ordering import OrderedGroups
from winledger.operators.selection import get_latest_per_key
from winledger.storage.scratch import materialize

DEAL_KEY = ["opportunity_id"]

# Order by event time, never by arrival time; `change_id` breaks ties.
CHANGE_ORDER = ["changed_at", "change_id"]


def is_open_after_change() -> Column:
    """Return whether a deal is open after a change: not deleted, won or lost."""
    return F.expr("NOT (is_deleted OR is_won OR is_lost)")


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each deal, which may be a deletion."""
    return get_latest_per_key(changes, DEAL_KEY, CHANGE_ORDER)


def apply_over_deal_timelines(
    changes: DataFrame,
    columns: Sequence[Column | str],
    transform: Callable[[OrderedGroups, DataFrame], DataFrame],
) -> DataFrame:
    """Apply `transform` to the selected columns of staged changes, passing it the per-deal window ordering.

    A duplicate event sorts next to its identical original, so it never registers as a change.
    Non-skewed deals therefore skip deduplication and need only one shuffle. Skewed deals (too large for
    one task) are deduplicated and then sliced, since no slice boundary can separate identical rows.
    """
    df = changes.select(*DEAL_KEY, *CHANGE_ORDER, *columns)
    timelines = OrderedGroups.measure(df, DEAL_KEY, CHANGE_ORDER)
    if not timelines.is_sliced:
        return transform(timelines, df)
    non_skewed, skewed = timelines.separate(df)
    return transform(OrderedGroups(DEAL_KEY, CHANGE_ORDER), non_skewed).unionByName(
        transform(timelines, materialize(skewed.distinct()))
    )
