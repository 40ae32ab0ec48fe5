"""Versioned deal history as a type 2 slowly changing dimension (SCD2)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winledger.history.changes import apply_over_deal_timelines
from winledger.operators.ordering import OrderedGroups

# A new version is created only when at least one of these columns changes.
TRACKED_COLUMNS = [
    "sales_agent",
    "product",
    "account",
    "deal_stage",
    "engage_date",
    "close_date",
    "close_value",
    "expected_close_date",
    "is_deleted",
]


def build_deal_versions(changes: DataFrame) -> DataFrame:
    """Build one row per deal version, including deletions, each valid until the next version begins."""
    versions = apply_over_deal_timelines(
        changes, [F.struct(*TRACKED_COLUMNS).alias("state")], _assign_version_numbers
    )
    return versions.selectExpr(
        "opportunity_id",
        "version_no",
        "change_id",
        "state.*",
        "changed_at AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


def _assign_version_numbers(timelines: OrderedGroups, changes: DataFrame) -> DataFrame:
    with_previous_state = timelines.window(
        changes, previous={"earlier_state": F.col("state")}
    )
    state_changes = with_previous_state.filter("NOT (state <=> earlier_state)").drop(
        "earlier_state"
    )
    return timelines.window(
        state_changes,
        following={"valid_to": F.col("changed_at")},
        running={"version_no": F.lit(1)},
    )
