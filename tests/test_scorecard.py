"""Tests for the fact table, rep scorecard and office ranking on inputs small enough to verify by hand."""

from datetime import date, timedelta

import pytest

from tests.support import data_dir, to_sorted_rows, create_source_df
from winledger.layers.aggregates import rep_scorecard
from winledger.layers.fact import sales_fact
from winledger.layers.staging import stage
from winledger.operators.frames import create_literal_df
from winledger.reports import queries, regions


@pytest.fixture
def fact_of(spark):
    def build_fact(deals, **dimensions):
        def stage_rows(export, rows):
            return stage(export, create_source_df(spark, export, rows))

        dimension_dfs = {
            name: stage_rows(name, rows)
            for name, rows in {"sales_teams": [], **dimensions}.items()
        }
        return sales_fact(
            stage_rows(
                "opportunities", [{"opportunity_id": "D", **deal} for deal in deals]
            ),
            dimension_dfs,
        )

    return build_fact


def test_duplicate_dimension_keys_do_not_duplicate_deals(fact_of):
    sectors = {"north co": "a", "North Co": None, "North Co ": "b"}
    accounts = [{"account": name, "sector": sector} for name, sector in sectors.items()]
    fact_df = fact_of(
        [{"account": " NORTH CO"}, {"account": "Ghost Ltd"}, {}], accounts=accounts
    )
    assert to_sorted_rows(fact_df.select("account", "sector")) == [
        ("Ghost Ltd", None),
        ("NORTH CO", "b"),
        (None, None),
    ]


def test_rep_names_are_normalized_to_roster_spelling(fact_of):
    roster = [{"sales_agent": "Ann", "manager": "M"}]
    fact_df = fact_of(
        [{"sales_agent": "ANN"}, {"sales_agent": "BO"}], sales_teams=roster
    )
    assert to_sorted_rows(fact_df.select("sales_agent", "manager")) == [
        ("Ann", "M"),
        ("BO", None),
    ]


def test_classifies_closing_speed_by_percentile(fact_of):
    def make_won_deal(days):
        close_date = date(2025, 1, 1) + timedelta(days)
        return {
            "sales_agent": str(days),
            "deal_stage": "Won",
            "engage_date": "2025-01-01",
            "close_date": str(close_date),
        }

    scorecard_df = rep_scorecard(
        fact_of([*map(make_won_deal, [10, 20, 30, 40, 50]), {"sales_agent": "idle"}])
    )
    classes = [
        speed
        for _, speed in to_sorted_rows(
            scorecard_df.select("sales_agent", "closing_speed")
        )
    ]
    assert classes == [
        "Fast Closer",
        "Average",
        "Average",
        "Average",
        "Needs Coaching",
        "No Closed Deals",
    ]
    assert to_sorted_rows(
        scorecard_df.select(scorecard_df.colRegex("`threshold_.*`")).distinct()
    ) == [(20.0, 40.0, 46.0, 30.0)]


def test_assigns_g4g_status_by_win_rate(fact_of):
    outcomes = {
        str(wins): ["Won"] * wins + ["Lost"] * (10 - wins) for wins in (4, 5, 6, 7)
    }
    deals = [
        {"sales_agent": rep, "deal_stage": outcome}
        for rep in outcomes
        for outcome in outcomes[rep]
    ]
    statuses_df = rep_scorecard(fact_of(deals)).select("win_rate_pct", "g4g_status")
    assert dict(statuses_df.collect()) == {
        40.0: "Red",
        50.0: "Red",
        60.0: "Yellow",
        70.0: "Green",
    }


def test_tied_offices_share_a_rank(spark):
    quarterly_df = create_literal_df(
        spark,
        [
            ("2025-Q1", office, 10, rate)
            for office, rate in (("C", 50.0), ("A", 60.0), (None, 60.0))
        ],
        "deal_close_quarter string, regional_office string, total_deals bigint, win_rate_pct double",
    )
    ranked = [
        (row[1], *row[4:])
        for row in regions.rank_offices_by_quarter(quarterly_df).collect()
    ]
    assert ranked == [("A", 56.7, 3.3, 1), (None, 56.7, 3.3, 1), ("C", 56.7, -6.7, 3)]


def parse_money(text):
    return None if text is None else int(text.replace("$", "").replace(",", ""))


SORT_KEYS = {
    "win_rate_by_region_manager": lambda row: (
        row.total_revenue is None,
        -(parse_money(row.total_revenue) or 0),
    ),
    "quarter_region_rank": lambda row: (row.deal_close_quarter, row.rank_in_quarter),
    "closing_speed_distribution": lambda row: (row.avg_days is None, row.avg_days),
    "g4g_distribution": lambda row: -row.rep_count,
    "top_open_value_reps": lambda row: -row.open_value,
    "stage_summary": lambda row: -row.total_deals,
    "win_rate_trend": lambda row: row.deal_close_quarter,
}


@pytest.mark.parametrize("name", SORT_KEYS)
def test_report_rows_are_sorted(spark, name):
    sort_keys = [
        SORT_KEYS[name](row)
        for row in getattr(queries, name)(spark, data_dir("sf0.01")).collect()
    ]
    assert sort_keys == sorted(sort_keys)
