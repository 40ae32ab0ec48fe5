"""Tests for the streaming jobs with out-of-order input, duplicates and mid-batch failures."""

from datetime import timedelta

import pyarrow as pa
import pytest

from tests.awkward_data import START, generate_edge_case_tables
from tests.support import (
    csv_lines,
    to_sorted_rows,
    create_source_df,
    stopping_before,
    write_export,
    write_source,
)
from winledger.dataset import SalesData
from winledger.sources.csv_exports import stream_lines
from winledger.sources.parquet import stream_source
from winledger.streaming.alerts import IdleDealAlerts
from winledger.streaming.batches import run_available_now
from winledger.streaming.bookings import DailyBookings
from winledger.streaming.deals import CurrentDeals, FactChanges
from winledger.streaming.exports import ExportStaging
from winledger.streaming.matching import WinBookingMatcher
from winledger.streaming.rep_totals import RepTotals, _deduplicate_record_batches

TABLES = generate_edge_case_tables()
CHANGES = "opportunity_changes"
BOOKINGS = "bookings"

# SQL definition name -> (job factory, input feeds, table before whose write a failure is injected).
JOBS = {
    "fact_changes": (
        lambda warehouse, data: FactChanges(warehouse, data.dimensions()),
        [CHANGES],
        "fact_changes",
    ),
    "current_deals": (
        lambda warehouse, _: CurrentDeals(warehouse),
        [CHANGES],
        "current_deals",
    ),
    "rep_totals": (
        lambda warehouse, data: RepTotals(warehouse, data.staged("products")),
        [CHANGES],
        "rep_totals",
    ),
    "idle_deal_alerts": (
        lambda warehouse, _: IdleDealAlerts(warehouse),
        [CHANGES],
        "idle_deal_alerts",
    ),
    "daily_bookings": (
        lambda warehouse, _: DailyBookings(warehouse),
        [BOOKINGS],
        "late_bookings",
    ),
    "win_bookings": (
        lambda warehouse, _: WinBookingMatcher(warehouse),
        [CHANGES, BOOKINGS],
        "win_bookings",
    ),
}


def test_lost_checkpoint_fails_instead_of_skipping_batches(
    spark, warehouse, tmp_path, monkeypatch
):
    def run_stream():
        run_available_now(
            DailyBookings(warehouse).writer(
                stream_source(spark, str(tmp_path / BOOKINGS), BOOKINGS)
            )
        )

    write_source(tmp_path / BOOKINGS / "0.parquet", BOOKINGS, TABLES[BOOKINGS][:5])
    run_stream()
    monkeypatch.setattr("winledger.streaming.batches.CHECKPOINTS", "fresh_checkpoints")
    with pytest.raises(Exception, match="checkpoint of daily_bookings was lost"):
        run_stream()


def test_export_files_are_staged_exactly_once(spark, warehouse, tmp_path):
    def write_and_stage(*file_ids):
        for file_id in file_ids:
            deals = [
                {"opportunity_id": f"D{file_id}", "deal_stage": " won"},
                {"account": "no id"},
            ]
            lines = csv_lines("opportunities", deals)
            write_export(
                tmp_path / "inbox",
                "opportunities",
                f"{file_id}.csv",
                [*lines, lines[0], "cut,short"],
            )
        job = ExportStaging(warehouse)
        run_available_now(
            job.writer(stream_lines(spark, str(tmp_path / "inbox"), "opportunities"))
        )
        return job

    write_and_stage(0, 1)
    with stopping_before("streamed_rejected_lines"):
        write_and_stage(2)
    job = write_and_stage(0, 3)
    staged = job.result().select("file_name", "opportunity_id", "is_won")
    assert to_sorted_rows(staged) == [
        (f"{file_id}.csv", f"D{file_id}", True) for file_id in range(4)
    ]
    assert (
        to_sorted_rows(job.rejected.read().select("reason"))
        == [("wrong_field_count",)] * 4
    )


def test_idle_alert_is_raised_as_event_time_advances_and_retracted_by_late_change(
    spark, warehouse
):
    job = IdleDealAlerts(warehouse, idle_hours=10)

    def process_change(batch_id, deal_id, hours, stage="Engaging"):
        change = {
            "change_id": batch_id,
            "opportunity_id": deal_id,
            "deal_stage": stage,
            "is_deleted": False,
        }
        job.write_batch(
            create_source_df(
                spark,
                CHANGES,
                [change | {"changed_at": START + timedelta(hours=hours)}],
            ),
            batch_id,
        )
        return to_sorted_rows(job.result().select("change_id", "alert_at"))

    assert process_change(0, "quiet", 0) == []
    assert process_change(1, None, 10) == []
    assert process_change(2, None, 11) == [(0, START + timedelta(hours=10))]
    assert process_change(3, "quiet", 10, stage="Lost") == []


def test_late_bookings_are_deduplicated(spark, warehouse):
    job = DailyBookings(warehouse)
    delays = {1: timedelta(hours=72), 2: timedelta(hours=72, microseconds=1)}
    rows = [
        {"booking_id": key, "booked_at": START, "received_at": START + delay}
        for key, delay in delays.items()
    ]
    for batch_id in range(2):
        job.write_batch(create_source_df(spark, BOOKINGS, rows * 2), batch_id)
    assert to_sorted_rows(job.late.read().select("booking_id")) == [(2,)]
    assert to_sorted_rows(job.result()) == [(START.date(), 1, 0.0, 1, 0.0)]


@pytest.mark.parametrize("limit, kept", [(1 << 20, [4, 5]), (1, [0, 1, 2, 3, 4, 5])])
def test_changes_are_deduplicated_across_record_batches_in_bounded_memory(
    monkeypatch, limit, kept
):
    monkeypatch.setattr("winledger.streaming.rep_totals._THINNED_BYTES", limit)
    changes = [
        {
            "opportunity_id": ["A", "B"],
            "saved_at": [n, n],
            "change_id": [2 * n, 2 * n + 1],
        }
        for n in range(3)
    ]
    assert (
        pa.Table.from_batches(
            _deduplicate_record_batches(map(pa.record_batch, changes))
        )["change_id"].to_pylist()
        == kept
    )


def test_rep_totals_are_exact_with_many_deals_per_state_row(
    spark, warehouse, empty_dir, tmp_path
):
    def make_change(change_id, deal_id, agent, value, days=0, **overrides):
        fields = {
            "sales_agent": agent,
            "deal_stage": "Won",
            "close_value": str(value),
            "is_deleted": False,
            **overrides,
        }
        return {
            "change_id": change_id,
            "opportunity_id": f"D{deal_id}",
            "changed_at": START + timedelta(days),
            **fields,
        }

    def run_and_count_state_updates(file_stem, changes):
        write_source(tmp_path / CHANGES / f"{file_stem}.parquet", CHANGES, changes)
        query = (
            job.writer(stream_source(spark, str(tmp_path / CHANGES), CHANGES))
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        return query.recentProgress[0].stateOperators[0].numRowsUpdated

    job = RepTotals(warehouse, SalesData(spark, empty_dir).staged("products"))
    large_value = 2**53 + 1
    assert (
        0
        < run_and_count_state_updates(
            "first", [make_change(i, i, "Ann", 1) for i in range(10_000)]
        )
        < 2_500
    )
    reassigned = make_change(10_000, 0, None, large_value)
    deleted = make_change(10_001, 1, "Ann", 1, is_deleted=True)
    late = make_change(10_002, 2, "Bo", 5, days=-1)
    duplicate = make_change(3, 3, "Ann", 1)
    assert (
        run_and_count_state_updates(
            "second", [reassigned, reassigned, deleted, late, duplicate]
        )
        == 2
    )
    assert to_sorted_rows(job.result()) == [
        ("ann", 9_998, 0, 0, 9_998, 0, 100.0),
        (None, 1, 0, 0, large_value, 0, 100.0),
    ]
