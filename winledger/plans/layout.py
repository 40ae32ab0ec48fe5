"""Partition layout of the fact and quarterly metrics tables, chosen so that a merge rewrites few partitions."""

import math
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from winledger.quality import QualityError
from winledger.session import by_default, setting
from winledger.storage.tables import Table, TableVersion

BUCKET_ROWS_SETTING = "spark.winledger.dealsPerBucket"
_DEFAULT_BUCKET_ROWS = 20_000_000
# Keeping one writer open per output partition lets a task write without sorting and spilling its rows.
_CONCURRENT_WRITERS_CONF = ("spark.sql.maxConcurrentOutputFileWriters", "64")
JOIN_SETTINGS = {
    # Let AQE use a shuffled hash join for small partitions, which avoids sorting the deals side.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Split skewed partitions early, because the task that joins a hot account may also write its rows.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def draft_fact(
    table: Table, fact: DataFrame, deals: DataFrame, **marks: Any
) -> TableVersion:
    """Write a fact draft partitioned by deal ID bucket and close quarter; raise if its row count differs from `deals`.

    The bucket count scales with the number of deals, so bucket size stays bounded as history grows.
    """
    expected_count = deals.count()
    rows_per_bucket = int(
        table.spark.conf.get(BUCKET_ROWS_SETTING, str(_DEFAULT_BUCKET_ROWS))
    )
    buckets = max(math.ceil(expected_count / rows_per_bucket), 1)
    draft = draft_fact_parts(
        table,
        repartition_for_write(fact, buckets),
        list(table.current().parts),
        buckets=buckets,
        **marks,
    )
    if (actual_count := table.read(draft).count()) != expected_count:
        raise QualityError(
            f"sales_fact: expected {expected_count} rows but found {actual_count}"
        )
    return draft


def repartition_for_write(rows: DataFrame, buckets: int) -> DataFrame:
    """Rebalance fact rows to limit the files per partition while spreading large partitions across tasks.

    With a single bucket, each task already writes only one file per quarter, so the wide rows are not shuffled.
    """
    if buckets == 1:
        return rows
    return (
        rows.withColumn("part", fact_partition_name(buckets))
        .hint("rebalance", "part")
        .drop("part")
    )


def draft_fact_parts(
    table: Table, rows: DataFrame, replaced: list[str], **marks: Any
) -> TableVersion:
    """Write a fact draft that overwrites the `replaced` partitions, without repartitioning the rows."""
    with setting(rows.sparkSession, *_CONCURRENT_WRITERS_CONF), by_default(
        rows.sparkSession, JOIN_SETTINGS
    ):
        return table.draft_parts(
            rows, fact_partition_name(marks["buckets"]), replaced, **marks
        )


def draft_by_quarter(
    table: Table, rows: DataFrame, _source: DataFrame, **marks: Any
) -> TableVersion:
    """Write a draft of an aggregate table, partitioned by close quarter."""
    return table.draft_parts(
        rows, quarter_partition_name(), table.current().parts, **marks
    )


def draft_whole(
    table: Table, rows: DataFrame, _source: DataFrame, **marks: Any
) -> TableVersion:
    """Write a draft of an unpartitioned table."""
    return table.draft(rows, **marks)


def bucket_partition_name(buckets: int) -> Column:
    """Return the partition name for a deal's hash bucket."""
    return F.pmod(F.xxhash64("opportunity_id"), F.lit(buckets)).cast("string")


def quarter_partition_name() -> Column:
    """Return the partition name for a row's close quarter."""
    return F.coalesce("deal_close_quarter", F.lit("undated"))


def fact_partition_name(buckets: int) -> Column:
    """Return the partition name for a fact row, e.g. `3-2025-Q1`."""
    return F.concat_ws("-", bucket_partition_name(buckets), quarter_partition_name())


def parse_fact_partition_name(partition_name: str) -> list[str]:
    """Split a fact partition name into its bucket and quarter."""
    return partition_name.split("-", 1)
