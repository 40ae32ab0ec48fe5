"""Incremental, exactly-once ingestion of export files into the raw tables.

A load first claims its files in the ledger, then appends to each table under its batch ID, and
finally records the files in the ledger. The claim survives an interrupted run, so the next run
retries the same batch, and tables that have already committed it skip the write.
"""

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from winledger.layers.raw import (
    REJECTED,
    REJECTED_LINES,
    SortedLines,
    report_unread_files,
)
from winledger.operators.frames import (
    create_literal_df,
    alias_columns,
    run_concurrently,
    union_all,
)
from winledger.sources import csv_exports
from winledger.sources.csv_exports import FILE_KEY, SKIPPED
from winledger.sources.schemas import EXPORTS, SCHEMAS
from winledger.storage.scratch import ScratchTable
from winledger.storage.tables import BASE_PART, Table, StagedFiles
from winledger.storage.warehouse import QUALITY, RAW, Warehouse

LEDGER_TABLE = "loaded_files"

_LEDGER_SCHEMA = StructType(
    [StructField(name, StringType()) for name in FILE_KEY]
    + [
        StructField(name, LongType())
        for name in ("total_lines", "skipped_lines", "rejected_lines", "landed_rows")
    ]
)


def load_new_files(
    warehouse: Warehouse,
    folder: str,
    files_per_load: int = 10_000,
    before_append: Callable[[str], None] | None = None,
) -> int:
    """Load every file in `folder` that is not yet in the ledger, and return the number of files loaded.

    Files are processed in batches of `files_per_load`. `before_append` is called with the table name
    before each append. Populate a warehouse with either this function or `refresh`, not both.
    """
    _create_tables(warehouse)
    report_unread_files(warehouse, folder)
    ledger = warehouse.table(RAW, LEDGER_TABLE)
    loaded_count = 0
    while files := ledger.current().marks.get("claimed") or _claim_files(
        ledger, folder, files_per_load
    ):
        _load_files(warehouse, folder, files, before_append)
        loaded_count += len(files)
    return loaded_count


def audit_ledger(warehouse: Warehouse) -> DataFrame:
    """Return the ledger with each file's `landed_rows` recomputed from the raw tables.

    A file's line counts reconcile only if no load dropped or duplicated a row.
    """
    raw_df = union_all(
        warehouse.read(RAW, export).withColumn("source_table", F.lit(export))
        for export in EXPORTS
    )
    landed_counts = raw_df.groupBy(*FILE_KEY).agg(F.count("*").alias("landed_rows"))
    ledger_df = warehouse.read(RAW, LEDGER_TABLE).drop("landed_rows")
    return ledger_df.join(landed_counts, ["file_name", "source_table"], "left").fillna(
        {"landed_rows": 0}
    )


def _create_tables(warehouse: Warehouse) -> None:
    for export in EXPORTS:
        table = warehouse.table(RAW, export)
        if (
            BASE_PART in table.current().parts
            and not warehouse.table(RAW, LEDGER_TABLE).exists()
        ):
            raise ValueError(f"{table.path} was not loaded through a ledger")
        table.create(StructType([*SCHEMAS[export], _LEDGER_SCHEMA["file_name"]]))
    warehouse.table(RAW, LEDGER_TABLE).create(_LEDGER_SCHEMA)


def _claim_files(ledger: Table, folder: str, max_files: int) -> list[list[str]]:
    pending_df = csv_exports.list_files(ledger.spark, folder).join(
        ledger.read(), FILE_KEY, "left_anti"
    )
    files = [list(file) for file in pending_df.orderBy(*FILE_KEY).take(max_files)]
    if files:
        version = ledger.current()
        ledger.publish(
            replace(
                version,
                marks={**version.marks, "claimed": files},
                number=version.number + 1,
            )
        )
    return files


def _load_files(
    warehouse: Warehouse,
    folder: str,
    files: list[list[str]],
    before_append: Callable[[str], None] | None,
) -> None:
    batch_id = warehouse.table(RAW, LEDGER_TABLE).current().marks.get("batch", 0) + 1

    def append_batch(
        layer: str, table_name: str, data: DataFrame | StagedFiles
    ) -> None:
        if before_append:
            before_append(table_name)
        warehouse.append(layer, table_name, data, batch_id)

    with (
        SortedLines(
            warehouse,
            csv_exports.read_lines(
                warehouse.spark, folder, [path for *_, path in files]
            ),
        ) as lines,
        ScratchTable(_build_ledger_entries(lines.read(), files)) as ledger_entries,
    ):
        run_concurrently(
            [partial(append_batch, RAW, name, lines.landed(name)) for name in EXPORTS]
            + [partial(append_batch, QUALITY, REJECTED_LINES, lines.rejected())]
        )
        append_batch(RAW, LEDGER_TABLE, warehouse.stamped(ledger_entries.rows))


def _build_ledger_entries(lines: DataFrame, files: list[list[str]]) -> DataFrame:
    """Build one ledger entry per claimed file, including empty files."""
    claimed_df = create_literal_df(
        lines.sparkSession, [key for *key, _ in files], _LEDGER_SCHEMA[: len(FILE_KEY)]
    )
    destination = F.col("destination")
    return (
        union_all([lines, claimed_df])
        .groupBy(*FILE_KEY)
        .agg(
            *alias_columns(
                total_lines=F.count(destination),
                skipped_lines=F.count_if(destination == SKIPPED),
                rejected_lines=F.count_if(destination == REJECTED),
                landed_rows=F.count_if(destination.isin(*EXPORTS)),
            )
        )
    )
