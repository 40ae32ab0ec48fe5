"""Merge the CRM change feed into a stored deals table.

Each stored row records the change that produced it, and deleted deals are kept as tombstones.
Only newer changes are applied, so late, duplicate and replayed changes are safe to merge.
"""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winledger.history.changes import CHANGE_ORDER, DEAL_KEY, get_latest_changes
from winledger.operators.joins import lookup_join
from winledger.storage.upserts import KeyedTable

CHANGE_COLUMNS = [*CHANGE_ORDER, "is_deleted"]


def add_empty_change_columns(df: DataFrame) -> DataFrame:
    """Add empty change columns to exported rows, so that any change supersedes them."""
    return df.selectExpr(
        "*",
        "timestamp(NULL) AS changed_at",
        "bigint(NULL) AS change_id",
        "false AS is_deleted",
    )


def get_applicable_changes(stored_df: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each deal's latest change in a batch, if it is newer than all of that deal's rows in `stored_df`.

    Only the key and change columns of the stored rows are scanned.
    """
    latest_changes = get_latest_changes(changes)
    position = F.struct(*CHANGE_ORDER)
    matched_df = lookup_join(
        stored_df, changes.select(*DEAL_KEY).distinct(), DEAL_KEY, "left_semi"
    )
    stored_positions = matched_df.groupBy(*DEAL_KEY).agg(
        F.max(position).alias("stored_position")
    )
    is_newer = F.isnull("stored_position") | (position > F.col("stored_position"))
    return (
        latest_changes.join(stored_positions, DEAL_KEY, "left")
        .filter(is_newer)
        .drop("stored_position")
    )


def merge_changes(deals: KeyedTable, changes: DataFrame) -> None:
    """Apply a batch of staged inserts, updates and deletes to a deals table in one commit."""
    stored_df = deals.all_versions()
    # Rows older than the whole batch cannot supersede any change, so this filter lets Parquet skip older files.
    recent_df = stored_df.filter(
        F.col("changed_at") >= changes.agg(F.min("changed_at")).scalar()
    )
    deals.upsert(get_applicable_changes(recent_df, changes.select(*stored_df.columns)))


def get_non_deleted_deals(deals: KeyedTable) -> DataFrame:
    """Return the non-deleted deals of a merged table, each with the ID of its last applied change."""
    non_deleted_df = deals.read().filter("NOT is_deleted").drop("is_deleted")
    return non_deleted_df.withColumnRenamed("change_id", "last_change_id")


def batch_by_arrival_time(changes: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split a backlog of changes into `num_batches` equal arrival-time intervals, to be merged in order."""
    arrival_micros = F.unix_micros("received_at")
    min_arrival, max_arrival = changes.agg(
        F.min(arrival_micros), F.max(arrival_micros)
    ).first()
    if min_arrival is None:
        return [changes] * num_batches
    span = max_arrival + 1 - min_arrival
    bounds = [
        F.timestamp_micros(F.lit(min_arrival + span * i // num_batches))
        for i in range(num_batches + 1)
    ]
    received_at = F.col("received_at")
    return [
        changes.filter((received_at >= start) & (received_at < end))
        for start, end in pairwise(bounds)
    ]
