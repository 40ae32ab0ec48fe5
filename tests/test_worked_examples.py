"""Tests with hand-calculated results for the boundary cases where business rules are easiest to misread."""

import math
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest

from tests.support import data_dir, to_sorted_rows, write_sources
from winledger.catalog import all_queries

QUERIES = all_queries()
DIMENSIONS = {
    "products": [
        {"product": "A", "series": "S", "sales_price": "100"},
        {"product": "B", "sales_price": "250"},
    ],
    "sales_teams": [
        {"sales_agent": name, "manager": "Mia", "regional_office": "East"}
        for name in ("Ann", "Bo")
    ],
}


def at(text):
    """Parse `MM-DD` with an optional time as a UTC timestamp in 2025, when January 6 is a Monday."""
    return datetime.fromisoformat(f"2025-{text}").replace(tzinfo=timezone.utc)


def save(deal_id, timestamp, stage, **overrides):
    fields = {
        "opportunity_id": deal_id,
        "sales_agent": "Ann",
        "product": "A",
        "deal_stage": stage,
    }
    return (
        fields
        | {
            "changed_at": at(timestamp),
            "received_at": at(timestamp),
            "is_deleted": stage is None,
        }
        | overrides
    )


def deal(stage, close_date=None, value=None, **overrides):
    fields = {
        "opportunity_id": "D",
        "sales_agent": "Ann",
        "product": "A",
        "account": "Acme",
        "deal_stage": stage,
    }
    return (
        fields
        | {"close_date": close_date, "close_value": value and str(value)}
        | overrides
    )


def booking(booking_id, timestamp, amount, **overrides):
    return {
        "booking_id": booking_id,
        "booked_at": at(timestamp),
        "received_at": at(timestamp),
        "amount": Decimal(amount),
    } | overrides


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on the given rows, assigning change IDs in input order."""

    def run_query(name, columns="*", changes=(), **tables):
        change_rows = [
            {"change_id": change_id} | change
            for change_id, change in enumerate(changes, 1)
        ]
        source_dir = write_sources(
            tmp_path / name, opportunity_changes=change_rows, **DIMENSIONS, **tables
        )
        return to_sorted_rows(QUERIES[name](spark, source_dir).select(*columns.split()))

    return run_query


def test_deal_history_breaks_ties_by_change_id_and_skips_no_op_changes(run):
    changes = [
        save("D", "01-02", "Engaging"),
        save("D", "01-02", "Won"),
        save("D", "01-03", "won "),
    ]
    changes.append(save("D", "01-01", "Prospecting"))
    assert run(
        "deal_history", "version_no change_id deal_stage valid_to is_current", changes
    ) == [
        (1, 4, "prospecting", at("01-02"), False),
        (2, 1, "engaging", at("01-02"), False),
        (3, 2, "closed_won", None, True),
    ]


def test_change_at_monday_midnight_applies_to_next_snapshot(run):
    changes = [
        save("D", "01-06", "Engaging", expected_close_date="2025-03-31"),
        save("D", "01-20", "Won"),
    ]
    assert run("weekly_open_snapshots", changes=changes) == [
        (date(2025, 1, 13), "East", "engaging", 1, 100, 100),
        (date(2025, 1, 20), "East", "engaging", 1, 100, 100),
    ]


REOPENED = [
    save("D", "01-01", "Engaging"),
    save("D", "01-03", "Lost"),
    save("D", "02-01", "Engaging"),
    save("D", "02-02", "Engaging", product="B", sales_agent="Bo"),
    save("D", "03-01", "Won", product="B", sales_agent="Bo"),
]


def test_reopened_deal_counts_each_stage_visit(run):
    assert run(
        "funnel_transitions", "from_stage to_stage stays share avg_days", REOPENED
    ) == [
        ("closed_lost", "engaging", 1, 1.0, 29.0),
        ("closed_won", "none", 1, 1.0, None),
        ("engaging", "closed_lost", 1, 0.5, 2.0),
        ("engaging", "closed_won", 1, 0.5, 28.0),
    ]
    assert run("stage_win_probability", changes=REOPENED) == [
        ("Mia", "engaging", 2, 0.5)
    ]


def test_reopened_deal_reenters_waterfall_and_exits_at_latest_price(run):
    assert run("open_value_waterfall", changes=REOPENED) == [
        (date(2025, 1, 1), 0, 100, 0, 0, 100, 0, 0),
        (date(2025, 2, 1), 0, 100, 150, 0, 0, 0, 250),
        (date(2025, 3, 1), 250, 0, 0, 250, 0, 0, 0),
    ]


def test_deal_exactly_at_threshold_is_not_stalled(run):
    changes = [
        save("done", "01-01", "Engaging"),
        save("done", "01-11", "Won"),
        save("edge", "01-10", "Engaging"),
    ]
    changes += [
        save("slow", "01-09", "Engaging"),
        save("slow", "01-20", "Engaging", sales_agent="Bo"),
    ]
    assert run("stalled_deals", changes=changes) == [
        ("slow", "Bo", "engaging", at("01-09"), 11.0, 10.0, 100)
    ]


def test_close_date_pushed_one_day_past_quarter_end_counts_as_slip(run):
    estimates = [
        "2025-03-31",
        "2025-04-01",
        "tbd",
        "2025-04-01",
        "2025-03-30",
        "2025-03-31",
    ]
    changes = [
        save("D", f"01-0{day}", "Engaging", expected_close_date=estimate)
        for day, estimate in enumerate(estimates, 1)
    ]
    assert run(
        "close_date_slippage", "pushes pulls quarter_slips net_slip_days", changes
    ) == [(2, 1, 1, 0)]


def test_change_received_at_month_start_restates_previous_month(run):
    def make_win(deal_id, value, received_at):
        return save(
            deal_id,
            "01-31",
            "Won",
            close_date="2025-01-31",
            close_value=value,
            received_at=at(received_at),
        )

    changes = [
        make_win("late", "1", "02-01"),
        make_win("fixed", "10", "01-31"),
        make_win("fixed", "20", "02-01"),
    ]
    changes += [make_win("gone", "100", "01-31"), save("gone", "03-01", None)]
    assert run("revenue_restatements", changes=changes) == [
        (date(2025, 1, 1), 2, 110, 2, 21, 1, 1, 1)
    ]


def test_quota_pace_on_day_47_of_92(run):
    quotas = [("Ann", "2026-Q3"), (" BO", "2026-Q3"), ("Ann", "2026-Q2")]
    tables = {
        "quotas": [
            {"sales_agent": rep, "quota_quarter": quarter, "quota_amount": "92"}
            for rep, quarter in quotas
        ],
        "opportunities": [
            deal("Won", "2026-06-30", 91),
            deal("Won", "2026-08-16", 47),
            deal("Won", "2026-07-01", 46, sales_agent="Bo"),
            deal("Won", "2026-08-17", 500, sales_agent="Bo"),
            deal("On Hold"),
        ],
    }
    assert run(
        "rep_quota_risk", "agent_key quota_quarter won_revenue status", **tables
    ) == [
        ("ann", "2026-Q2", 91, "missed"),
        ("ann", "2026-Q3", 47, "on_track"),
        ("bo", "2026-Q3", 46, "at_risk"),
    ]
    assert run("quota_coverage", **tables) == [
        ("East", 2, 1, 184, 93, 91, 100, 100 / 91)
    ]


def test_forecast_call_submitted_at_start_of_next_quarter_is_excluded(run):
    submissions = [
        (2, "01-05", 90),
        (1, "01-05", 50),
        (3, "03-31T23:59:59", 150),
        (4, "04-01", 100),
    ]
    base_call = {"manager": " MIA", "forecast_quarter": "2025-Q1"}
    calls = [
        base_call | {"call_id": n, "forecast_amount": amount, "submitted_at": at(ts)}
        for n, ts, amount in submissions
    ]
    actual = run(
        "forecast_vs_actual",
        forecast_calls=calls,
        opportunities=[deal("Won", "2025-03-31", 100)],
    )
    assert actual == [("mia", "2025-Q1", 3, 50, 150, 100, -50.0, 50.0)]


def test_credit_that_zeroes_balance_counts_as_churn(run):
    amounts = [("01-31", "1200"), ("02-01", "-200"), ("04-30", "-1000")]
    bookings = [
        booking(n, ts, amount, account="Acme", contract_months=12)
        for n, (ts, amount) in enumerate(amounts)
    ]
    assert run("contract_value_movement", bookings=bookings * 2) == [
        (date(2025, 1, 1), 1200.0, 0.0, 0.0, 0.0, 1200.0, 1),
        (date(2025, 2, 1), 0.0, 0.0, -200.0, 0.0, 1000.0, 1),
        (date(2025, 3, 1), 0.0, 0.0, 0.0, 0.0, 1000.0, 1),
        (date(2025, 4, 1), 0.0, 0.0, 0.0, -1000.0, 0.0, 0),
    ]


def test_one_unit_difference_is_mismatch_and_mart_reconciles_all_variances(run):
    billed = {"near": "100.99", "off": "101", "lost": "5", "NEAR": "7"}
    tables = {
        "opportunities": [
            deal("Won", "2025-03-31", 100, opportunity_id=deal_id)
            for deal_id in ("near", "off", "unbilled")
        ]
        + [deal("Lost", opportunity_id="lost")],
        "bookings": [
            booking(n, "04-01", billed[deal_id], opportunity_id=deal_id)
            for n, deal_id in enumerate(billed)
        ],
    }
    assert dict(run("bookings_reconciliation", "opportunity_id status", **tables)) == {
        "near": "matched",
        "off": "amount_differs",
        "unbilled": "not_booked",
        "lost": "not_won",
        "NEAR": "not_in_crm",
    }
    assert run("all_sources_mart", **tables) == [
        ("mia", "2025-Q1", None, None, 300, 0.0, -100.0, -100.0, -100.0, 0.0),
        ("mia", "2025-Q2", None, None, 0, 206.99, 100.99, 101.0, 0.0, 5.0),
        (None, "2025-Q2", None, None, 0, 7.0, 0.0, 0.0, 0.0, 7.0),
    ]


def test_quarter_without_deals_resets_red_streak(run):
    close_dates = ["2024-12-31", "2025-01-01", "2025-07-01"]
    deals = [deal("Lost", day) for day in close_dates] + [
        deal("Won", day, sales_agent="Bo") for day in close_dates
    ]
    actual = run(
        "g4g_heatmap",
        "sales_agent deal_close_quarter previous_status red_streak",
        opportunities=deals,
    )
    assert actual[:3] == [
        ("Ann", "2024-Q4", None, 1),
        ("Ann", "2025-Q1", "Red", 2),
        ("Ann", "2025-Q3", None, 1),
    ]


def test_open_deal_is_censored_at_its_current_age(run):
    deals = [
        deal("Won", "2026-08-17", engage_date="2026-08-12"),
        deal("Engaging", engage_date="2026-08-12"),
    ]
    deals += [
        deal("Lost", "2026-01-10", engage_date=day)
        for day in ("2026-01-01", "2026-01-01", "2026-01-11")
    ]
    assert run("time_to_close_curve", opportunities=deals) == [
        ("S", 5, 4, 1, 0.75),
        ("S", 9, 2, 2, 0.0),
    ]


def test_rep_overlap_includes_close_date(run):
    deals = [deal("Won", "2025-01-10", engage_date="2025-01-01")]
    deals += [
        deal("Engaging", sales_agent="Bo", engage_date=day)
        for day in ("2025-01-10", "2025-01-11")
    ]
    assert run("account_rep_overlap", opportunities=deals) == [("acme", 3, 2, 1, 2)]


def test_rollup_counts_account_once_across_reps_and_periods(run):
    deals = [
        deal("Won", "2025-03-31", 10),
        deal("Engaging", sales_agent="Bo", account=" ACME"),
    ]
    deals.append(deal("Lost", account=""))
    actual = run(
        "org_drilldown",
        "org_level period total_deals won_revenue accounts win_rate_pct",
        opportunities=deals,
    )
    assert len(actual) == 14 and actual[:3] == [
        ("company", "2025-Q1", 1, 10, 1, 100.0),
        ("company", "all", 3, 10, 1, 33.3),
        ("company", "undated", 2, 0, 1, 0.0),
    ]


def test_average_does_not_overflow_when_sum_exceeds_long_range(run):
    assert run(
        "aov_by_segment",
        "avg_order_value",
        opportunities=[deal("Won", value=5 * 10**18)] * 2,
    ) == [(5e18,)]


def test_quarter_with_missing_losses_is_flagged_as_anomaly(spark):
    flagged = QUERIES["win_rate_anomalies"](spark, data_dir("sf0.1")).filter(
        "is_suspect"
    )
    assert "2023-Q4" in {row.deal_close_quarter for row in flagged.collect()}
