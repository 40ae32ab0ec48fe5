"""Run the maintenance jobs on a source directory, simulating the failures and replays they must tolerate.

`target` is the warehouse directory. If it is omitted, the job does a trial run in the shared checkpoint directory.
"""

import contextlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winledger.dataset import open_data
from winledger.functions.arithmetic import total
from winledger.functions.metrics import won_revenue
from winledger.history.changes import DEAL_KEY
from winledger.layers.fact import materialize_dimensions
from winledger.operators.frames import alias_columns, union_all
from winledger.plans import merging
from winledger.plans.extracts import export_extracts
from winledger.plans.publishing import publish_fact
from winledger.plans.quarters import METRICS, SCORECARD, IncrementalQuarterlyTables
from winledger.plans.refresh import DERIVED_TABLES, DerivedTable, rebuild, rebuild_table
from winledger.storage.upserts import KeyedTable
from winledger.storage.warehouse import ANALYTICS, RAW, STAGING, Warehouse


class _SimulatedFailure(Exception):
    """Raised to abort the first attempt of a recovery test."""


def rebuild_after_stop(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    stop_at: str = "sales_fact",
) -> DataFrame:
    """Abort a rebuild before `stop_at` is published, resume it, and report which attempt built each table."""

    def inject_failure(table_name: str, _df: DataFrame) -> None:
        if table_name == stop_at:
            raise _SimulatedFailure(table_name)

    warehouse = Warehouse(spark, target)
    warehouse.replace_all(RAW, open_data(spark, data_dir).exports())
    with contextlib.suppress(_SimulatedFailure):
        rebuild(warehouse, audit=inject_failure)
    resumed_warehouse = Warehouse(spark, warehouse.root, warehouse.prefix)
    rebuild(resumed_warehouse)
    return union_all(
        _build_summary(resumed_warehouse, derived) for derived in DERIVED_TABLES
    )


def opportunity_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert the change feed into the staged deals, batch by batch."""
    data = open_data(spark, data_dir)
    deals = KeyedTable(
        Warehouse(spark, target).table(STAGING, "merged_opportunities"), DEAL_KEY
    )
    deals.replace(merging.add_empty_change_columns(data.deals()))
    for batch in _append_replayed_batch(
        merging.batch_by_arrival_time(data.changes(), batches)
    ):
        merging.merge_changes(deals, batch)
    return merging.get_non_deleted_deals(deals).drop("changed_at")


def incremental_quarterly_metrics(
    spark: SparkSession, data_dir: str, target: str | None = None, batches: int = 3
) -> DataFrame:
    """Incrementally update the fact table and quarterly metrics, rewriting only the quarters that change."""
    data = open_data(spark, data_dir)
    warehouse = Warehouse(spark, target)
    dimensions = materialize_dimensions(data.dimensions())
    publish_fact(warehouse, data.deals(), dimensions)
    quarterly_tables = IncrementalQuarterlyTables(warehouse, dimensions)
    quarterly_tables.update_metrics()
    for batch in _append_replayed_batch(
        merging.batch_by_arrival_time(data.changes(), batches)
    ):
        quarterly_tables.apply(batch)
    return warehouse.read(ANALYTICS, METRICS)


def dashboard_extracts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the analytics layer and export it as CSV files per office, with a manifest of their contents."""
    data = open_data(spark, data_dir)
    warehouse = Warehouse(spark, target)
    publish_fact(warehouse, data.deals(), data.dimensions())
    for aggregate in (METRICS, SCORECARD):
        rebuild_table(warehouse, aggregate)
    return export_extracts(warehouse)


def _append_replayed_batch(batches: list[DataFrame]) -> list[DataFrame]:
    """Append the oldest batch again to simulate redelivery after a feed outage."""
    return [*batches, batches[0]]


def _build_summary(warehouse: Warehouse, derived: DerivedTable) -> DataFrame:
    table = warehouse.table(derived.layer, derived.name)
    version = table.current()
    if "total_revenue" in version.schema.names:
        revenue = total("total_revenue")
    elif "is_won" in version.schema.names:
        revenue = won_revenue()
    else:
        revenue = F.lit(None)
    return table.read(version).agg(
        *alias_columns(
            table_name=F.lit(derived.name),
            row_count=F.count("*"),
            built_in_attempt=F.lit(version.marks["attempt"]).cast("bigint"),
            won_revenue=revenue.cast("bigint"),
        )
    )
