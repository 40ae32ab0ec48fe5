"""Quality checks for the live feeds: delivery metrics and reconciliation against the export."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winledger.functions.periods import MICROS_PER_HOUR, utc_date
from winledger.history.changes import CHANGE_ORDER, DEAL_KEY, get_latest_changes
from winledger.operators.frames import alias_columns, union_all
from winledger.operators.joins import lookup_join
from winledger.operators.selection import get_min_per_key
from winledger.sources.schemas import FEEDS, SCHEMAS
from winledger.storage.scratch import materialize

_COMPARED_COLUMNS = SCHEMAS["opportunities"].names[1:]


def profile_feed_delivery(
    feeds: Mapping[str, DataFrame], late_after_hours: int = 72
) -> DataFrame:
    """Summarize event counts, duplicate deliveries and delivery delay per feed and UTC arrival date."""

    def select_deliveries(feed: str, df: DataFrame) -> DataFrame:
        event_id_col, event_time_col = FEEDS[feed]
        delay = F.unix_micros("received_at") - F.unix_micros(event_time_col)
        return df.select(
            *alias_columns(
                feed=F.lit(feed),
                event_id=F.col(event_id_col),
                received_date=utc_date("received_at"),
                delay=delay,
            )
        )

    deliveries = union_all(select_deliveries(feed, df) for feed, df in feeds.items())
    events = deliveries.groupBy(*deliveries.columns).count()
    return events.groupBy("feed", "received_date").agg(
        *alias_columns(
            events=F.count("*"),
            repeated_deliveries=F.sum("count") - F.count("*"),
            late_events=F.count_if(F.col("delay") > late_after_hours * MICROS_PER_HOUR),
            max_delay_hours=F.max("delay") / MICROS_PER_HOUR,
        )
    )


def detect_export_drift(
    deals: DataFrame, changes: DataFrame, exported_on: date
) -> DataFrame:
    """Return the deals that differ between the export and the change feed as of the start of `exported_on`.

    The `finding` is `missing_from_export`, `deleted_in_feed` or `differs`, or `value_lacking` if every
    differing column is null or unparseable on one side. A deal duplicated in the export is compared
    using its closest matching row. Deals absent from the feed cannot be checked.
    """
    pre_export_changes = changes.filter(utc_date("changed_at") < exported_on)
    feed_values = F.struct(*_COMPARED_COLUMNS).alias("saved")
    expected_df = materialize(
        get_latest_changes(
            pre_export_changes.select(
                *DEAL_KEY, *CHANGE_ORDER, "is_deleted", feed_values
            )
        )
    )
    differing_columns = F.array_compact(
        F.array(
            *[
                F.when(F.expr(f"NOT {name} <=> saved.{name}"), name)
                for name in _COMPARED_COLUMNS
            ]
        )
    )
    has_conflict = F.expr(
        f"({' OR '.join(f'{name} != saved.{name}' for name in _COMPARED_COLUMNS)}) IS TRUE"
    )
    compared_df = lookup_join(deals, expected_df, DEAL_KEY, "inner").select(
        *DEAL_KEY, *alias_columns(names=differing_columns, contradicts=has_conflict)
    )
    ranking_exprs = [
        "contradicts",
        "size(names) AS differences",
        "array_join(names, ',') AS names",
    ]
    closest_matches = get_min_per_key(
        compared_df.selectExpr(*DEAL_KEY, *ranking_exprs), DEAL_KEY
    )
    findings = expected_df.join(closest_matches, DEAL_KEY, "left").selectExpr(
        *DEAL_KEY,
        "change_id AS last_change_id",
        """CASE WHEN is_deleted THEN if(differences IS NULL, NULL, 'deleted_in_feed')
                WHEN differences IS NULL THEN 'missing_from_export'
                WHEN contradicts THEN 'differs'
                WHEN differences > 0 THEN 'value_lacking' END AS finding""",
        "if(is_deleted, NULL, names) AS differing_columns",
    )
    return findings.filter("finding IS NOT NULL")
