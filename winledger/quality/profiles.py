"""Column profiling: value frequencies, missing values and parse failures, in one scan per table."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from winledger.functions.arithmetic import total
from winledger.layers.staging import PARSERS, is_data_row
from winledger.operators.frames import (
    explode_variants,
    create_literal_df,
    alias_columns,
    union_all,
)

_COLUMN_KEYS = ["table_name", "column_name"]


def count_value_frequencies(df: DataFrame, column: str) -> DataFrame:
    """Return each distinct value of a column with its row count, most frequent first."""
    counts = df.groupBy(column).agg(F.count("*").alias("row_count"))
    return counts.orderBy(F.desc("row_count"), F.asc_nulls_last(column))


def null_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows, nulls and empty strings in every column of the given tables."""

    def count_nulls(table_name: str, df: DataFrame) -> DataFrame:
        count_exprs = [
            f"struct('{name}' AS column_name, count(*) AS row_count, count_if(`{name}` IS NULL) AS null_count, "
            + (f"count_if(`{name}` = '')" if dtype == "string" else "0L")
            + " AS blank_count)"
            for name, dtype in df.dtypes
        ]
        counts = df.selectExpr(f"array({', '.join(count_exprs)}) AS counts")
        return counts.select(F.lit(table_name).alias("table_name"), F.inline("counts"))

    return union_all(count_nulls(table_name, df) for table_name, df in tables.items())


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each column of all-string tables: nulls, distinct values, padding, max length and most frequent value."""
    cells = union_all(
        df.unpivot([], df.columns, "column_name", "value").withColumn(
            "table_name", F.lit(table_name)
        )
        for table_name, df in tables.items()
    )
    value = F.col("value")
    columns_by_table = {table_name: df.columns for table_name, df in tables.items()}
    return _group_frequencies_by_column(cells, columns_by_table).agg(
        *alias_columns(
            row_count=total("frequency"),
            null_count=total("frequency", value.isNull()),
            distinct_values=F.count(value),
            padded_values=total(
                "frequency", value.startswith(" ") | value.endswith(" ")
            ),
            max_length=F.max(F.length(value)).cast("bigint"),
            top_value=_most_frequent_value(),
            top_count=F.max(F.when(value.isNotNull(), F.col("frequency")).otherwise(0)),
        )
    )


def profile_parse_failures(exports: Mapping[str, DataFrame]) -> DataFrame:
    """Count staging parse outcomes for each raw date and numeric column, with its most frequent unparseable value."""

    def get_parse_results(export: str, raw_df: DataFrame) -> DataFrame:
        cell_exprs = [
            {
                "column_name": F.lit(name),
                "text": F.col(name),
                "parses": parse(F.col(name)).isNotNull(),
            }
            for name, parse in PARSERS[export].items()
        ]
        return raw_df.filter(is_data_row(export)).select(
            F.lit(export).alias("table_name"), explode_variants(cell_exprs)
        )

    cells = union_all(
        get_parse_results(export, raw_df) for export, raw_df in exports.items()
    ).selectExpr(
        *_COLUMN_KEYS,
        """CASE WHEN text IS NULL THEN 'null' WHEN parses THEN 'parsed' WHEN trim(text) = '' THEN 'blank'
                ELSE 'failed' END AS verdict""",
        "CASE WHEN NOT parses AND trim(text) != '' THEN text END AS value",
    )
    count_exprs = [
        total("frequency", F.col("verdict") == outcome).alias(f"{outcome}_values")
        for outcome in ("null", "blank", "parsed", "failed")
    ]
    columns_by_table = {export: list(PARSERS[export]) for export in exports}
    return _group_frequencies_by_column(cells, columns_by_table).agg(
        *count_exprs, _most_frequent_value().alias("top_failed_value")
    )


def _group_frequencies_by_column(
    cells: DataFrame, columns_by_table: Mapping[str, list[str]]
) -> GroupedData:
    """Return value frequencies grouped by table and column, including the columns of empty tables."""
    column_keys = [
        (table_name, column)
        for table_name in columns_by_table
        for column in columns_by_table[table_name]
    ]
    all_columns_df = create_literal_df(
        cells.sparkSession, column_keys, "table_name string, column_name string"
    )
    frequencies = cells.groupBy(*cells.columns).agg(F.count("*").alias("frequency"))
    return union_all([frequencies, all_columns_df]).groupBy(*_COLUMN_KEYS)


def _most_frequent_value() -> Column:
    return F.expr(
        "min(CASE WHEN value IS NOT NULL THEN struct(-frequency, value) END).value"
    )
