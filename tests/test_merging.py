"""Tests for merging change feed batches that are out of order, replayed or interrupted."""

from datetime import timedelta

import pytest

from tests.awkward_data import START
from tests.support import to_sorted_rows, create_source_df, stopping_before
from winledger.dataset import ANALYTICS_TABLES, SalesData
from winledger.layers.staging import stage, stage_changes
from winledger.plans import layout
from winledger.plans.layout import BUCKET_ROWS_SETTING
from winledger.plans.publishing import publish_fact
from winledger.plans.quarters import IncrementalQuarterlyTables, merge_into_analytics
from winledger.plans.refresh import rebuild, find_stale_tables
from winledger.reports.queries import win_rate_trend
from winledger.sources.schemas import EXPORTS
from winledger.storage.tables import Table
from winledger.storage.warehouse import ANALYTICS, RAW


def test_rewrites_only_affected_quarters_and_drops_empty_partitions(
    spark, warehouse, empty_dir
):
    def make_won_deal(deal_id, close_date):
        return {
            "opportunity_id": deal_id,
            "deal_stage": "Won",
            "close_date": close_date,
            "close_value": "10",
        }

    def create_changes_df(*changes):
        rows = [
            {
                "change_id": change_id,
                "changed_at": START + timedelta(change_id),
                "is_deleted": False,
                **fields,
            }
            for change_id, fields in changes
        ]
        return stage_changes(create_source_df(spark, "opportunity_changes", rows))

    def read_quarterly_revenue():
        return to_sorted_rows(
            warehouse.read(ANALYTICS, "quarterly_metrics_agg").select(
                "deal_close_quarter", "total_revenue"
            )
        )

    def get_partitions():
        return [
            table.current().parts
            for table in (quarterly_tables.fact_table, quarterly_tables.metrics_table)
        ]

    dimensions = SalesData(spark, empty_dir).dimensions()
    deals = [
        make_won_deal("settled", "2024-01-05"),
        make_won_deal("moves", "2024-04-05"),
    ]
    deals += [make_won_deal("moves", "2024-07-05"), make_won_deal("goes", "2024-07-06")]
    publish_fact(
        warehouse,
        stage("opportunities", create_source_df(spark, "opportunities", deals)),
        dimensions,
    )
    quarterly_tables = IncrementalQuarterlyTables(warehouse, dimensions)
    quarterly_tables.update_metrics()
    initial_partitions = get_partitions()

    batch_df = create_changes_df(
        (5, make_won_deal("moves", "2025-01-01")),
        (6, {"opportunity_id": "goes", "is_deleted": True}),
    )
    with stopping_before("quarterly_metrics_agg"):
        quarterly_tables.apply(batch_df)
    quarterly_tables.apply(batch_df)
    assert read_quarterly_revenue() == [("2024-Q1", 10), ("2025-Q1", 10)]
    unchanged = [
        list(dict(new.items() & old.items()))
        for new, old in zip(get_partitions(), initial_partitions)
    ]
    assert unchanged == [["0-2024-Q1"], ["2024-Q1"]]

    merged_partitions = get_partitions()
    quarterly_tables.apply(
        batch_df.unionByName(
            create_changes_df(
                (1, make_won_deal("goes", "2024-01-07")),
                (2, make_won_deal("moves", "2024-01-08")),
            )
        )
    )
    assert get_partitions() == merged_partitions
    assert to_sorted_rows(
        warehouse.read(ANALYTICS, "sales_fact").select("opportunity_id")
    ) == [("moves",), ("settled",)]


def test_reports_and_sql_are_current_after_each_refresh_and_merge(
    spark, warehouse, configure
):
    def refresh(*values):
        deals = [
            {
                "opportunity_id": value,
                "deal_stage": "Won",
                "close_value": value,
                **defaults,
            }
            for value in values
        ]
        exports = {
            name: create_source_df(
                spark, name, deals if name == "opportunities" else []
            )
            for name in EXPORTS
        }
        warehouse.replace_all(RAW, exports)
        rebuild(warehouse)

    def merge(deal_id, change_id=1, **overrides):
        change = {
            "opportunity_id": deal_id,
            "change_id": change_id,
            "changed_at": START,
            "is_deleted": False,
            **defaults,
        }
        merge_into_analytics(
            warehouse,
            [
                stage_changes(
                    create_source_df(spark, "opportunity_changes", [change | overrides])
                )
            ],
        )

    def assert_metrics(win_rates, revenue):
        for name, column in zip(
            ANALYTICS_TABLES, ("close_value", "total_revenue", "total_revenue")
        ):
            total_df = spark.sql(
                f"SELECT sum({column}) FROM {warehouse.catalog_name(ANALYTICS, name)}"
            )
            assert total_df.first()[0] == revenue
        assert [
            row.win_rate_pct for row in win_rate_trend(spark, warehouse.root).collect()
        ] == win_rates
        assert find_stale_tables(warehouse) == []

    configure(BUCKET_ROWS_SETTING, 1)
    defaults = {"close_date": "2025-02-01"}
    refresh("10", "20")
    assert_metrics([100.0], 30)
    merge("10", deal_stage="Lost")
    assert_metrics([50.0], 20)
    refresh("10")
    assert_metrics([100.0], 10)
    merge("10", deal_stage="Won", close_value="5000")
    assert_metrics([100.0], 5000)
    merge("10", change_id=2, is_deleted=True)
    assert_metrics([], None)


@pytest.mark.parametrize("filter_words, most_shuffled", [(1_000, 3_000), (1, 40_000)])
def test_unchanged_rows_are_preserved_and_shuffled_only_when_filter_is_saturated(
    spark, warehouse, empty_dir, configure, monkeypatch, filter_words, most_shuffled
):
    def make_won_deals(count, value):
        fields = {
            "deal_stage": "Won",
            "close_date": "2024-01-05",
            "close_value": value,
            "changed_at": START,
        }
        return [
            {"opportunity_id": f"D{n}", "change_id": n, "is_deleted": False, **fields}
            for n in range(count)
        ]

    def count_shuffled_rows(plan):
        metric = plan.metrics().get("shuffleRecordsWritten")
        children = plan.children()
        child_total = sum(
            count_shuffled_rows(children.apply(i)) for i in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    def draft_parts_spy(df, *args, **kwargs):
        df.collect()
        shuffled_row_counts.append(
            count_shuffled_rows(df._jdf.queryExecution().executedPlan())
        )
        return Table.draft_parts(quarterly_tables.fact_table, df, *args, **kwargs)

    dimensions = SalesData(spark, empty_dir).dimensions()
    shuffled_row_counts = []
    publish_fact(
        warehouse,
        stage(
            "opportunities",
            create_source_df(spark, "opportunities", make_won_deals(10_000, "1")),
        ),
        dimensions,
    )
    quarterly_tables = IncrementalQuarterlyTables(warehouse, dimensions)
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr("winledger.operators.joins._MOST_WORDS", filter_words)
    monkeypatch.setattr(quarterly_tables.fact_table, "draft_parts", draft_parts_spy)
    quarterly_tables.apply(
        stage_changes(
            create_source_df(spark, "opportunity_changes", make_won_deals(400, "2"))
        )
    )

    result_df = warehouse.read(ANALYTICS, "sales_fact").select(
        "opportunity_id", "close_value"
    )
    assert to_sorted_rows(result_df) == sorted(
        (f"D{n}", 2 if n < 400 else 1) for n in range(10_000)
    )
    assert 0 < shuffled_row_counts[0] < most_shuffled


@pytest.mark.parametrize("spared_bytes, scans", [(1 << 20, 1), (0, 2)])
def test_single_bucket_fact_skips_rebalance_and_avoids_rescan_for_few_false_positives(
    spark, warehouse, empty_dir, monkeypatch, spared_bytes, scans
):
    def make_won_deals(count, value):
        fields = {
            "deal_stage": "Won",
            "close_date": "2024-01-05",
            "close_value": value,
            "changed_at": START,
        }
        return [
            {"opportunity_id": f"D{n}", "change_id": n, "is_deleted": False, **fields}
            for n in range(count)
        ]

    def draft_fact_parts_spy(table, df, *args, **kwargs):
        plans.append(df._jdf.queryExecution().optimizedPlan())
        return original_draft(table, df, *args, **kwargs)

    dimensions = SalesData(spark, empty_dir).dimensions()
    plans = []
    original_draft = layout.draft_fact_parts
    monkeypatch.setattr(layout, "draft_fact_parts", draft_fact_parts_spy)
    monkeypatch.setattr("winledger.operators.joins._MOST_WORDS", 2)
    monkeypatch.setattr("winledger.plans.quarters._MOST_SPARED_BYTES", spared_bytes)
    publish_fact(
        warehouse,
        stage(
            "opportunities",
            create_source_df(spark, "opportunities", make_won_deals(500, "1")),
        ),
        dimensions,
    )
    IncrementalQuarterlyTables(warehouse, dimensions).apply(
        stage_changes(
            create_source_df(spark, "opportunity_changes", make_won_deals(50, "2"))
        )
    )

    result_df = warehouse.read(ANALYTICS, "sales_fact").select(
        "opportunity_id", "close_value"
    )
    assert to_sorted_rows(result_df) == sorted(
        (f"D{n}", 2 if n < 50 else 1) for n in range(500)
    )
    assert not any("Rebalance" in plan.toString() for plan in plans)
    leaves = plans[1].collectLeaves()
    assert (
        sum(
            "loaded_at" in leaves.apply(i).schema().toDDL()
            for i in range(leaves.size())
        )
        == scans
    )
