"""Streaming reconciliation of CRM wins with billing system bookings."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from winledger.functions.periods import MICROS_PER_DAY
from winledger.layers.staging import stage_changes
from winledger.operators.frames import (
    run_concurrently,
    get_shuffle_partitions,
    union_all,
)
from winledger.operators.joins import lookup_join
from winledger.storage.upserts import KeyedTable
from winledger.storage.warehouse import STAGING, Warehouse
from winledger.streaming.batches import (
    LiveView,
    append_first_deliveries,
    for_each_batch,
)

_WIN_COLUMNS = ["change_id", "opportunity_id", "changed_at", "close_value"]
_BOOKING_COLUMNS = ["booking_id", "opportunity_id", "booked_at", "amount"]
_WINS_PER_GROUP = 64


class WinBookingMatcher:
    """Matches each win in the CRM feed to bookings for the same deal within a time window.

    An unmatched win is emitted immediately and retracted when a matching booking arrives. Both sides
    are stored in tables rather than join state, so no match is lost however late either side arrives.
    """

    def __init__(
        self, warehouse: Warehouse, days_before: int = 7, days_after: int = 30
    ) -> None:
        self.wins = warehouse.table(STAGING, "matchable_wins")
        self.bookings = warehouse.table(STAGING, "matchable_bookings")
        self.matches = KeyedTable(
            warehouse.table(STAGING, "win_bookings"), ["change_id", "booking_id"]
        )
        columns = [
            *self.matches.keys,
            *_WIN_COLUMNS[1:],
            "booked_at",
            "double(amount) AS amount",
        ]
        self.shown = LiveView(
            warehouse,
            "stream_win_booking_match",
            self.matches,
            columns,
            "NOT is_withdrawn",
        )
        self._warehouse = warehouse
        self._before = days_before * MICROS_PER_DAY
        self._after = days_after * MICROS_PER_DAY

    def writer(
        self, change_feed: DataFrame, billing_feed: DataFrame
    ) -> DataStreamWriter:
        """Build the stream writer for both raw feeds. They are unioned into one stream and share a checkpoint."""
        wins = (
            stage_changes(change_feed)
            .filter("is_won AND NOT is_deleted")
            .select(*_WIN_COLUMNS)
        )
        events = union_all([wins, billing_feed.select(*_BOOKING_COLUMNS)])
        return for_each_batch(
            events, self._warehouse, "win_booking_match", self.write_batch, self.shown
        )

    def write_batch(self, events: DataFrame, batch_id: int) -> None:
        """Store a batch's new wins and bookings, and upsert the resulting matches."""
        if self.matches.table.has_batch(batch_id):
            return
        join_sides = [
            (self.wins, _WIN_COLUMNS, "change_id"),
            (self.bookings, _BOOKING_COLUMNS, "booking_id"),
        ]
        new_wins, new_bookings = run_concurrently(
            partial(
                append_first_deliveries,
                events.select(*columns).dropna(subset=key),
                table,
                key,
                batch_id,
            )
            for table, columns, key in join_sides
        )
        booking_filter = F.col("booked_at").between(
            *_get_time_bounds(new_wins, "changed_at", self._before, self._after)
        )
        win_filter = F.col("changed_at").between(
            *_get_time_bounds(new_bookings, "booked_at", self._after, self._before)
        )
        new_win_matches = self._pairs(
            new_wins, self.bookings.read().filter(booking_filter)
        )
        prior_win_matches = self._pairs(
            self.wins.read_other_batches(batch_id).filter(win_filter), new_bookings
        )

        unmatched = new_wins.join(
            new_win_matches.select("change_id").distinct(), "change_id", "left_anti"
        )
        inserts = union_all([new_win_matches, prior_win_matches, unmatched]).withColumn(
            "is_withdrawn", F.lit(False)
        )
        retractions = (
            prior_win_matches.select("change_id")
            .distinct()
            .withColumn("is_withdrawn", F.lit(True))
        )
        self.matches.upsert(union_all([inserts, retractions]), batch=batch_id)

    def result(self) -> DataFrame:
        """Return the matched pairs and the wins that are still unmatched."""
        return self.shown.read()

    def _pairs(self, wins: DataFrame, bookings: DataFrame) -> DataFrame:
        """Range-join wins to bookings, comparing each win only with the one or two time bins its window overlaps.

        Skewed (deal, bin) keys are salted: wins are hashed into groups and the bin's bookings are
        replicated to each group, so that no single task has to write all of a key's matches.
        """
        bin_width = self._before + self._after + 1
        win_time = F.unix_micros("changed_at")
        booking_time = F.unix_micros("booked_at")
        window_start = win_time - self._before
        window_end = win_time + self._after

        def get_bin(micros: Column) -> Column:
            return micros - F.pmod(micros, F.lit(bin_width))

        binned_wins = wins.withColumn(
            "band",
            F.explode(
                F.array_distinct(F.array(get_bin(window_start), get_bin(window_end)))
            ),
        )
        join_keys = ["opportunity_id", "band"]
        num_salts = F.coalesce("groups", F.lit(1))
        skewed_keys = (
            binned_wins.groupBy(*join_keys)
            .agg(F.ceil(F.count("*") / _WINS_PER_GROUP).alias("groups"))
            .filter("groups > 1")
        )
        salted_wins = lookup_join(binned_wins, skewed_keys, join_keys).withColumn(
            "group", F.pmod(F.xxhash64("change_id"), num_salts)
        )
        replicated_bookings = lookup_join(
            bookings.withColumn("band", get_bin(booking_time)), skewed_keys, join_keys
        ).withColumn("group", F.explode(F.sequence(F.lit(0), num_salts - 1)))
        repartitioned_wins = salted_wins.repartition(
            get_shuffle_partitions(wins.sparkSession), *join_keys, "group"
        )
        candidates = repartitioned_wins.join(
            replicated_bookings.drop("groups").hint("merge"), [*join_keys, "group"]
        )
        return candidates.filter(booking_time.between(window_start, window_end)).drop(
            "band", "group", "groups"
        )


def _get_time_bounds(
    rows: DataFrame, time_col: str, before_micros: int, after_micros: int
) -> list[Column]:
    """Return the padded time range of `rows` as literals, for Parquet data skipping on the other side of the join."""
    bounds = rows.agg(
        F.min(F.unix_micros(time_col)) - before_micros,
        F.max(F.unix_micros(time_col)) + after_micros,
    ).first()
    return [F.timestamp_micros(F.lit(bound).cast("bigint")) for bound in bounds]
