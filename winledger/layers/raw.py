"""The raw layer: the four exports as length-limited text, the source of truth for downstream tables."""

import logging
import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from winledger.operators.frames import create_literal_df, run_concurrently, union_all
from winledger.sources import csv_exports
from winledger.sources.csv_exports import FILE_KEY, LANDED, SKIPPED
from winledger.sources.schemas import EXPORT_MAX_LENGTHS, EXPORTS, MAX_LENGTH
from winledger.storage.files import HadoopPath
from winledger.storage.tables import StagedFiles
from winledger.storage.warehouse import QUALITY, RAW, Warehouse

logger = logging.getLogger(__name__)

REJECTED = "rejected"
REJECTED_LINES = "rejected_lines"
REJECTED_ROWS = "rejected_rows"
UNREAD_FILES = "unread_files"
_INCOMING = "incoming"

# The most reliable column in each export for detecting header rows loaded as data.
HEADER_CHECK_COLUMNS = {
    "opportunities": "deal_stage",
    "accounts": "account",
    "products": "product",
    "sales_teams": "sales_agent",
}


class SortedLines:
    """CSV lines written once, partitioned by destination: an export's name, `REJECTED` or `SKIPPED`.

    Partitions are moved into tables without a rewrite. The context manager deletes the rest on exit.
    """

    def __init__(self, warehouse: Warehouse, lines: DataFrame) -> None:
        outcome = F.col("outcome")
        destination = F.when(outcome == LANDED, F.col("source_table")).when(
            outcome == SKIPPED, SKIPPED
        )
        classified_df = csv_exports.classify_lines(lines).withColumn(
            "destination", destination.otherwise(REJECTED)
        )
        columns = [
            "destination",
            *FILE_KEY,
            "line_text",
            "outcome AS reason",
            *csv_exports.build_landing_exprs(),
        ]
        self._spark = warehouse.spark
        self._folder = warehouse.path(_INCOMING, uuid.uuid4().hex)
        self._rows = warehouse.stamped(classified_df.selectExpr(*columns))
        self._rows.write.partitionBy("destination").parquet(self._folder)

    def landed(self, export: str) -> StagedFiles:
        """Return the staged files for an export's raw table, including the `file_name` column."""
        return self._written(
            export,
            with_varchar_limits(
                self._rows.select("file_name", *EXPORT_MAX_LENGTHS[export]), export
            ),
        )

    def rejected(self) -> StagedFiles:
        """Return the staged files with the source file, text and `reason` of each rejected line."""
        return self._written(
            REJECTED, self._rows.select(*FILE_KEY, "line_text", "reason", "loaded_at")
        )

    def read(self) -> DataFrame:
        """Read the lines not yet moved into a table, with their `destination`."""
        return self._spark.read.schema(self._rows.schema).parquet(self._folder)

    def _written(self, destination: str, schema_df: DataFrame) -> StagedFiles:
        return StagedFiles(
            f"{self._folder}/destination={destination}", schema_df.schema
        )

    def __enter__(self) -> "SortedLines":
        return self

    def __exit__(self, *_exc_info: object) -> None:
        HadoopPath(self._spark, self._folder).remove()


def ingest_csv(warehouse: Warehouse, folder: str) -> None:
    """Replace the raw tables with the CSV exports in `folder`, in one pass, and quarantine the malformed lines."""

    def load_exports() -> None:
        with SortedLines(
            warehouse, csv_exports.read_lines(warehouse.spark, folder)
        ) as lines:
            warehouse.replace_all(QUALITY, {REJECTED_LINES: lines.rejected()})
            warehouse.replace_all(
                RAW, {export: lines.landed(export) for export in EXPORTS}
            )

    run_concurrently([load_exports, partial(report_unread_files, warehouse, folder)])


def report_unread_files(warehouse: Warehouse, folder: str) -> None:
    """Record and log the files that must be renamed before they can be loaded."""
    paths = csv_exports.unread_files(warehouse.spark, folder)
    if paths:
        logger.warning(
            "%d files in %s have names that hide them, such as %s",
            len(paths),
            folder,
            paths[0],
        )
    warehouse.store(
        QUALITY,
        UNREAD_FILES,
        create_literal_df(warehouse.spark, [[path] for path in paths], "path string"),
    )


def load_raw_tables(warehouse: Warehouse, sources: Mapping[str, DataFrame]) -> None:
    """Replace the raw tables with unmodified `sources`, quarantining rows that exceed a length limit."""
    valid_tables = {
        export: with_varchar_limits(df.filter(~exceeds_length_limit(export)), export)
        for export, df in sources.items()
    }
    rejected_df = union_all(
        df.filter(exceeds_length_limit(export)).select(
            F.lit(export).alias("table_name"),
            F.to_json(F.struct(*df.columns)).alias("record"),
        )
        for export, df in sources.items()
    )
    write_rejected = partial(warehouse.store, QUALITY, REJECTED_ROWS, rejected_df)
    run_concurrently(
        [partial(warehouse.replace_all, RAW, valid_tables), write_rejected]
    )


def exceeds_length_limit(export: str) -> Column:
    """Return whether any value in an export's row exceeds its length limit. The result is never null."""
    condition = " OR ".join(
        f"length({name}) > {limit}"
        for name, limit in EXPORT_MAX_LENGTHS[export].items()
    )
    return F.expr(f"({condition}) IS TRUE")


def with_varchar_limits(df: DataFrame, export: str) -> DataFrame:
    """Add length limit metadata to already validated columns so that the catalog lists them as VARCHAR."""
    limits = EXPORT_MAX_LENGTHS[export]
    varchar_columns = [
        F.col(name).alias(name, metadata={MAX_LENGTH: limit})
        for name, limit in limits.items()
    ]
    return df.select(
        *varchar_columns, *[name for name in df.columns if name not in limits]
    )


def is_header_row(export: str) -> Column:
    """Return whether a raw row is a header: the value in its check column equals the column name."""
    check_column = HEADER_CHECK_COLUMNS[export]
    return F.col(check_column) == check_column


def header_rows(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Count each distinct header row in the raw tables, for review before deletion."""
    headers_df = union_all(
        df.filter(is_header_row(export)).select(
            F.lit(export).alias("table_name"),
            F.array_join(F.array(*EXPORT_MAX_LENGTHS[export]), ",", "").alias(
                "header_line"
            ),
        )
        for export, df in sources.items()
    )
    return headers_df.groupBy("table_name", "header_line").agg(
        F.count("*").alias("row_count")
    )


def delete_header_rows(warehouse: Warehouse) -> None:
    """Delete header rows from the stored raw tables. An interrupted run loses no data rows."""
    run_concurrently(
        partial(warehouse.delete_where, RAW, export, is_header_row(export))
        for export in EXPORTS
    )
