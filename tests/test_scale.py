"""Scalability tests for running on a cluster: task skew, scan pruning and shuffle counts."""

import re
from collections import Counter
from datetime import timedelta
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.awkward_data import START
from tests.support import data_dir, run_in_background, create_source_df, write_source
from winledger.catalog import all_queries
from winledger.dataset import SalesData
from winledger.layers.fact import join_dimension
from winledger.layers.staging import stage, stage_changes
from winledger.operators.ordering import SLICE_ROWS_SETTING, OrderedGroups
from winledger.plans.layout import BUCKET_ROWS_SETTING
from winledger.plans.publishing import publish_fact
from winledger.plans.quarters import IncrementalQuarterlyTables
from winledger.reports.regions import org_drilldown
from winledger.sources.parquet import stream_source
from winledger.sources.schemas import SCHEMAS
from winledger.storage.tables import Table
from winledger.storage.upserts import KeyedTable
from winledger.storage.warehouse import Warehouse
from winledger.streaming.alerts import IdleDealAlerts
from winledger.streaming.batches import run_available_now
from winledger.streaming.rep_totals import RepTotals

CHANGES = "opportunity_changes"
QUERIES = all_queries()
SLICING_QUERIES = [
    "deal_history",
    "weekly_open_snapshots",
    "open_value_waterfall",
    "funnel_transitions",
    "stalled_deals",
    "stage_win_probability",
    "close_date_slippage",
    "deal_handoffs",
    "account_concentration",
    "manager_discounting",
]


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def largest_task_share(df):
    partition_ids = (
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(Counter(partition_ids).values()) / len(partition_ids)


@pytest.fixture(scope="module")
def sliced_results(request, spark, awkward_dir):
    session = spark.newSession()
    session.conf.set(SLICE_ROWS_SETTING, "40")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield from run_in_background(
        request, lambda name: QUERIES[name](session, awkward_dir).toArrow()
    )


def test_skewed_account_join_is_distributed_across_tasks(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 32)
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    ids_df = spark.range(0, 90_000, numPartitions=16)
    deals_df = ids_df.selectExpr(
        "xxhash64(id) AS id", "string(if(id % 3 = 0, 0, id)) AS account"
    )
    accounts_df = spark.range(30_000).selectExpr(
        *[f"string(id) AS {name}" for name in SCHEMAS["accounts"].names]
    )
    assert largest_task_share(join_dimension(deals_df, "accounts", accounts_df)) < 0.1


def test_skewed_deal_window_is_distributed_across_tasks(spark, configure):
    configure(SLICE_ROWS_SETTING, 1_000)
    configure("spark.sql.shuffle.partitions", 32)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    changes_df = spark.range(90_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS deal")
    windowed_df = OrderedGroups.measure(changes_df, ["deal"], ["id"]).window(
        changes_df, previous={"earlier": F.col("id")}
    )
    assert largest_task_share(windowed_df) < 0.1


def test_report_scans_only_required_tables_and_columns(spark):
    plan = get_final_plan(QUERIES["win_rate_trend"](spark, data_dir("sf0.001")))
    assert sorted(
        re.findall(r"FileScan parquet \[(.*?)\]", re.sub(r"#\d+L?", "", plan))
    ) == [
        "opportunity_id,sales_agent,deal_stage,close_date",
        "sales_agent,manager,regional_office",
    ]


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("close_date_slippage", 1),
        ("annual_contract_value", 1),
        ("bookings_reconciliation", 2),
    ],
)
def test_large_tables_have_no_redundant_shuffles(spark, name, shuffles):
    assert (
        get_final_plan(QUERIES[name](spark, data_dir("sf0.001"))).count(
            "Exchange hashpartitioning"
        )
        == shuffles
    )


def test_reconciliation_avoids_extra_joins_and_drilldown_aggregates_before_expand(
    spark,
):
    reconciliation_plan = get_final_plan(
        QUERIES["dq_row_reconciliation"](spark, data_dir("sf0.001"))
    )
    assert "Join" not in reconciliation_plan
    drilldown_plan = get_final_plan(
        QUERIES["org_drilldown"](spark, data_dir("sf0.001"))
    )
    assert (
        drilldown_plan.count("FileScan") == 2
        and "HashAggregate" in drilldown_plan.partition("Expand")[2]
    )


@pytest.mark.parametrize("deals", [5_000_000, 50_000_000])
def test_drilldown_expands_bounded_number_of_deals_per_task(spark, deals):
    columns = [
        "regional_office",
        "manager",
        "sales_agent",
        "account",
        "deal_close_quarter",
    ]
    fact_df = spark.range(deals).selectExpr(
        "id AS close_value", "true AS is_won", *[f"hex(id) AS {c}" for c in columns]
    )
    expand_subplan = (
        org_drilldown(fact_df)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Expand")[2]
    )
    num_partitions, shuffle_origin = re.search(
        r"Exchange hashpartitioning\(.*, (\d+)\), (\w+)", expand_subplan
    ).groups()
    assert (
        deals / int(num_partitions) <= 100_000
        and shuffle_origin == "REPARTITION_BY_NUM"
    )


@pytest.fixture
def rows_read(monkeypatch):
    """Provide a function that runs an action and returns the total row count of the table files it reads."""
    original_read, files = Table.read, set()

    def spy_read(table, *args, **kwargs):
        df = original_read(table, *args, **kwargs)
        files.update(df.inputFiles())
        return df

    def count_rows_read(action):
        files.clear()
        action()
        return sum(
            pq.read_metadata(unquote(urlparse(file).path)).num_rows for file in files
        )

    monkeypatch.setattr(Table, "read", spy_read)
    return count_rows_read


def saves(change_ids, close_date="2024-01-05"):
    common_fields = {
        "changed_at": START,
        "is_deleted": False,
        "deal_stage": "Won",
        "close_date": close_date,
    }
    return [
        {"opportunity_id": f"D{change_id}", "change_id": change_id, **common_fields}
        for change_id in change_ids
    ]


def test_merge_reads_do_not_scale_with_history_size(
    spark, configure, rows_read, empty_dir
):
    def measure_rows_read(history_size):
        warehouse = Warehouse(spark)
        dimensions = SalesData(spark, empty_dir).dimensions()
        export_df = create_source_df(spark, "opportunities", saves(range(history_size)))
        publish_fact(warehouse, stage("opportunities", export_df), dimensions)
        quarters = IncrementalQuarterlyTables(warehouse, dimensions)
        quarters.update_metrics()
        return rows_read(
            lambda: quarters.apply(
                stage_changes(
                    create_source_df(spark, CHANGES, saves([-1], "2026-01-01"))
                )
            )
        )

    configure(BUCKET_ROWS_SETTING, 500)
    assert measure_rows_read(10_000) < 1.2 * measure_rows_read(1_000)


def test_rep_totals_batch_reads_do_not_scale_with_history_size(
    spark, rows_read, empty_dir, tmp_path
):
    def measure_rows_read(history_size):
        job = RepTotals(
            Warehouse(spark), SalesData(spark, empty_dir).staged("products")
        )
        folder = tmp_path / str(history_size)
        for name, change_ids in (("history", range(history_size)), ("batch", [-1])):
            write_source(folder / f"{name}.parquet", CHANGES, saves(change_ids))
            row_count = rows_read(
                lambda: run_available_now(
                    job.writer(stream_source(spark, str(folder), CHANGES))
                )
            )
        return row_count

    assert measure_rows_read(1_000) == measure_rows_read(100)


def test_alert_batch_scans_do_not_scale_with_history_size(
    spark, configure, monkeypatch
):
    def measure_rows_scanned(history_size):
        job = IdleDealAlerts(Warehouse(spark))
        for batch_id, change_ids in enumerate([range(history_size), [-1], [-2]]):
            overrides = {
                "deal_stage": "Engaging",
                "changed_at": START + timedelta(days=100 * batch_id),
            }
            job.write_batch(
                create_source_df(
                    spark, CHANGES, [row | overrides for row in saves(change_ids)]
                ),
                batch_id,
            )
        upserted_dfs[-1].collect()
        leaves = upserted_dfs[-1]._jdf.queryExecution().executedPlan().collectLeaves()
        scan_metrics = [
            leaves.apply(i).metrics().get("numOutputRows") for i in range(leaves.size())
        ]
        return sum(
            metric.get().value() for metric in scan_metrics if metric.isDefined()
        )

    def spy_upsert(table, df, **kwargs):
        upserted_dfs.append(df)
        original_upsert(table, df, **kwargs)

    original_upsert = KeyedTable.upsert
    upserted_dfs = []
    monkeypatch.setattr(KeyedTable, "upsert", spy_upsert)
    configure("spark.sql.adaptive.enabled", False)
    assert 0 < measure_rows_scanned(1_000) == measure_rows_scanned(100)
