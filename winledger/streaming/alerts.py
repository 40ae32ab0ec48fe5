"""Inactivity alerts for open deals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from winledger.functions.periods import MICROS_PER_HOUR
from winledger.history.changes import DEAL_KEY, is_open_after_change
from winledger.layers.staging import stage_changes
from winledger.operators.frames import alias_columns, union_all
from winledger.operators.joins import lookup_join
from winledger.storage.upserts import KeyedTable
from winledger.storage.warehouse import STAGING, Warehouse
from winledger.streaming.batches import LiveView, for_each_batch

# `due_at` is in epoch microseconds because Parquet data skipping works on integers but not on Spark's timestamps.
_ALERT_COLUMNS = ["change_id", "opportunity_id", "sales_agent", "deal_stage", "due_at"]


class IdleDealAlerts:
    """Raises an alert when an open deal has no changes for more than `idle_hours` of event time.

    An alert is retracted if a late-arriving change shows that the deal was active.

    Event time is split into tumbling windows of `idle_hours`. Only a deal's last change in a window can
    start a long enough gap, so the job stores just the first timestamp and the last change per window.
    """

    def __init__(self, warehouse: Warehouse, idle_hours: int = 720) -> None:
        self.activity = warehouse.table(STAGING, "deal_activity")
        self.alerts = KeyedTable(
            warehouse.table(STAGING, "idle_deal_alerts"),
            [*DEAL_KEY, "change_id"],
            sorted_by="due_at",
        )
        columns = [*_ALERT_COLUMNS[:-1], "timestamp_micros(due_at) AS alert_at"]
        self.shown = LiveView(
            warehouse,
            "stream_idle_deal_alerts",
            self.alerts,
            columns,
            "NOT is_withdrawn",
        )
        self._warehouse = warehouse
        self._limit = idle_hours * MICROS_PER_HOUR

    def writer(self, feed: DataFrame) -> DataStreamWriter:
        """Build the stream writer for the raw change feed."""
        return for_each_batch(
            feed, self._warehouse, "idle_deal_alerts", self.write_batch, self.shown
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Re-evaluate alerts for deals in the batch and deals that cross the idle threshold as event time advances."""
        if self.alerts.table.has_batch(batch_id):
            return
        self.activity.append(self._per_period(stage_changes(batch_df)), batch_id)

        previous_max_time = F.lit(self.alerts.table.current().marks.get("clock")).cast(
            "bigint"
        )
        event_time = F.unix_micros("changed_at")
        cutoff_time, max_time = batch_df.agg(
            F.least(F.min(event_time), previous_max_time),
            F.greatest(F.max(event_time), previous_max_time),
        ).first()

        # Alerts due before `cutoff_time` cannot be affected, so skip older activity and alerts.
        recent = self.activity.read().filter(
            F.col("last.at") >= F.lit(cutoff_time) - self._limit
        )
        overdue = recent.filter(
            F.col("last.at").between(
                previous_max_time - self._limit, F.lit(max_time) - self._limit
            )
        )
        affected_keys = (
            union_all([self.activity.read_batch(batch_id), overdue])
            .select(*DEAL_KEY)
            .distinct()
        )

        due_alerts = self._due_alerts(
            lookup_join(recent, affected_keys, DEAL_KEY, "left_semi"), F.lit(max_time)
        )
        self.alerts.create(due_alerts.schema)
        active_alerts = self.alerts.rows_for(
            affected_keys, F.col("due_at") >= cutoff_time
        ).filter("NOT is_withdrawn")
        self.alerts.upsert(
            _diff_alerts(due_alerts, active_alerts), batch=batch_id, clock=max_time
        )

    def result(self) -> DataFrame:
        """Return the active alerts."""
        return self.shown.read()

    def _per_period(self, changes: DataFrame) -> DataFrame:
        event_time = F.unix_micros("changed_at")
        change = F.struct(
            event_time.alias("at"),
            "change_id",
            "sales_agent",
            "deal_stage",
            is_open_after_change().alias("is_open"),
        )
        window_start = event_time - F.pmod(event_time, F.lit(max(self._limit, 1)))
        return _merged(
            changes.select(
                *DEAL_KEY,
                *alias_columns(period=window_start, first_at=event_time, last=change),
            )
        )

    def _due_alerts(self, activity: DataFrame, max_time: Column) -> DataFrame:
        gap_end = F.coalesce(
            F.lead("first_at").over(Window.partitionBy(*DEAL_KEY).orderBy("period")),
            max_time,
        )
        gaps = _merged(activity).select(*DEAL_KEY, "last.*", gap_end.alias("until"))
        alerts = gaps.filter(f"is_open AND until - at > {self._limit}")
        return alerts.withColumn("due_at", F.col("at") + self._limit).selectExpr(
            *_ALERT_COLUMNS, "false AS is_withdrawn"
        )


def _merged(activity: DataFrame) -> DataFrame:
    return activity.groupBy(*DEAL_KEY, "period").agg(
        *alias_columns(first_at=F.min("first_at"), last=F.max("last"))
    )


def _diff_alerts(due_alerts: DataFrame, active_alerts: DataFrame) -> DataFrame:
    """Return newly due alerts, plus retractions for active alerts that are no longer due."""
    combined = union_all(
        [due_alerts, active_alerts.withColumn("is_withdrawn", F.lit(True))]
    )
    compared = combined.groupBy(*_ALERT_COLUMNS).agg(
        *alias_columns(is_withdrawn=F.bool_and("is_withdrawn"), sides=F.count("*"))
    )
    return compared.filter("sides = 1").drop("sides")
