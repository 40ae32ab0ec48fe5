"""Helpers for building and combining DataFrames and running Spark actions concurrently."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import reduce
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from literal rows, using Arrow to avoid starting a Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column to its keyword name, for use in `select` and `agg`."""
    return [column.alias(name) for name, column in columns.items()]


def explode_variants(variants: Iterable[Mapping[str, Column]]) -> Column:
    """Build a `select` expression that explodes each row into one row per variant. Variants must share a schema."""
    return F.inline(
        F.array(*[F.struct(*alias_columns(**variant)) for variant in variants])
    )


def repartition_across_cores(df: DataFrame) -> DataFrame:
    """Repartition a compactly stored table across all cores ahead of an operation that multiplies its rows."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(num_cores, len(df.inputFiles())))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial shuffle partition count. Passing it to `repartition` prevents AQE from coalescing."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(actions: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently, so that small jobs do not leave the cluster idle."""
    spark = SparkSession.active()
    with ThreadPoolExecutor(max_workers=8) as pool:
        # Wrap each action separately so that each thread gets its own copy of the job group and scheduler pool.
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
