"""Row counts and their reconciliation across layers."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from winledger.functions.arithmetic import total, totals
from winledger.layers.staging import is_data_row, staging_table_name
from winledger.operators.frames import alias_columns, union_all
from winledger.quality import QualityError
from winledger.sources.schemas import EXPORTS


class _PipelineStep(NamedTuple):
    source: str
    target: str
    drops: Column


def count_table_rows(
    tables: Mapping[str, DataFrame], count_column: str = "row_count"
) -> DataFrame:
    """Return one row per table with its row count. For Parquet, the counts come from the file footers."""
    return union_all(
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias(count_column))
        for name, df in tables.items()
    )


def merge_counts(*count_dfs: DataFrame) -> DataFrame:
    """Merge DataFrames of counts by `table_name`, filling missing counts with 0."""
    combined_df = union_all(count_dfs)
    return combined_df.groupBy("table_name").agg(
        *totals(*combined_df.drop("table_name").columns)
    )


def require_same_rows(source: DataFrame, target: DataFrame, what: str) -> None:
    """Raise `QualityError` if `source` and `target` have different row counts."""
    counts = dict(count_table_rows({"source": source, "target": target}).collect())
    if counts["source"] != counts["target"]:
        raise QualityError(
            f"{what}: expected {counts['source']} rows but found {counts['target']}"
        )


def row_reconciliation(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Reconcile the source and target row counts of each pipeline step, allowing for expected drops.

    `tables` holds the four raw, four staging and three analytics tables by name. Aggregate tables are
    counted by the number of deals they cover. Each table is scanned once.
    """
    steps = [
        _PipelineStep(export, staging_table_name(export), ~is_data_row(export))
        for export in EXPORTS
    ] + [
        _PipelineStep("stg_opportunities", "sales_fact", F.lit(False)),
        _PipelineStep("sales_fact", "quarterly_metrics_agg", F.isnull("close_date")),
        _PipelineStep("sales_fact", "rep_performance_agg", F.lit(False)),
    ]
    difference = F.sum("target_rows") - F.sum("source_rows")
    return (
        union_all(_count_rows_by_step(name, df, steps) for name, df in tables.items())
        .groupBy("source", "target")
        .agg(
            *alias_columns(
                source_rows=F.sum("source_rows"),
                target_rows=F.sum("target_rows"),
                difference=difference,
                expected_drops=F.sum("expected_drops"),
                balanced=difference + F.sum("expected_drops") == 0,
            )
        )
    )


def _count_rows_by_step(
    table_name: str, df: DataFrame, steps: Sequence[_PipelineStep]
) -> DataFrame:
    """Return one row per step that reads or writes the table, with the table's counts as source or target."""
    row_count = total("total_deals") if "total_deals" in df.columns else F.count("*")
    step_counts = [
        F.struct(
            *alias_columns(
                source=F.lit(step.source),
                target=F.lit(step.target),
                source_rows=row_count if table_name == step.source else F.lit(0),
                target_rows=row_count if table_name == step.target else F.lit(0),
                expected_drops=(
                    F.count_if(step.drops) if table_name == step.source else F.lit(0)
                ),
            )
        )
        for step in steps
        if table_name in (step.source, step.target)
    ]
    return df.agg(F.array(*step_counts).alias("sides")).select(F.inline("sides"))
