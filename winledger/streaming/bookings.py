"""Running daily totals of the billing feed."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from winledger.functions.arithmetic import totals
from winledger.functions.periods import MICROS_PER_HOUR, utc_date
from winledger.operators.frames import alias_columns, run_concurrently, union_all
from winledger.storage.warehouse import QUALITY, STAGING, Warehouse
from winledger.streaming.batches import (
    LiveView,
    append_first_deliveries,
    for_each_batch,
)

_VIEW_COLUMNS = (
    "booking_date",
    "on_time_bookings",
    "double(on_time_amount) AS on_time_amount",
    "late_bookings",
    "double(late_amount) AS late_amount",
)


class DailyBookings:
    """Maintains booking counts and amounts per UTC day. Late arrivals are counted and recorded separately."""

    def __init__(self, warehouse: Warehouse, late_after_hours: int = 72) -> None:
        self.received = warehouse.table(STAGING, "received_bookings")
        self.late = warehouse.table(QUALITY, "late_bookings")
        self.totals = warehouse.table(STAGING, "daily_bookings")
        self.shown = LiveView(
            warehouse, "stream_daily_bookings", self.totals, _VIEW_COLUMNS
        )
        self._warehouse = warehouse
        self._allowed_delay = late_after_hours * MICROS_PER_HOUR

    def writer(self, feed: DataFrame) -> DataStreamWriter:
        """Build the stream writer for the billing feed."""
        return for_each_batch(
            feed, self._warehouse, "daily_bookings", self.write_batch, self.shown
        )

    def write_batch(self, bookings: DataFrame, batch_id: int) -> None:
        """Deduplicate and store a batch of bookings, then update the daily totals and the late bookings table."""
        new_bookings = append_first_deliveries(
            bookings, self.received, "booking_id", batch_id
        )
        is_late = (
            F.unix_micros("received_at") - F.unix_micros("booked_at")
            > self._allowed_delay
        )
        run_concurrently(
            [
                partial(self.late.append, new_bookings.filter(is_late), batch_id),
                partial(self._add, new_bookings, is_late, batch_id),
            ]
        )

    def result(self) -> DataFrame:
        """Return the current daily totals."""
        return self.shown.read()

    def _add(self, new_bookings: DataFrame, is_late: Column, batch_id: int) -> None:
        """Add new bookings to the totals. The table has only one row per day, so it is overwritten in full."""
        if self.totals.has_batch(batch_id):
            return
        metrics = {}
        for status, condition in (("on_time", ~is_late), ("late", is_late)):
            metrics[f"{status}_bookings"] = condition.cast("bigint")
            metrics[f"{status}_amount"] = F.when(condition, F.col("amount")).cast(
                "decimal(38,2)"
            )
        rows = new_bookings.select(
            utc_date("booked_at").alias("booking_date"), *alias_columns(**metrics)
        )
        rows = union_all([rows, self.totals.read()]) if self.totals.exists() else rows
        daily_totals = rows.groupBy("booking_date").agg(*totals(*metrics))
        self.totals.replace(daily_totals, batch=batch_id)
