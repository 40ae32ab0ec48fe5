"""CSV extracts of the analytics tables, one folder per table and office, for file-based dashboards.

Each export is written to a new folder, which the published manifest points to. Readers that use the
manifest therefore see one complete snapshot, with no files from earlier exports.
"""

import uuid
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from winledger.dataset import ANALYTICS_TABLES
from winledger.functions.arithmetic import total
from winledger.functions.metrics import won_revenue
from winledger.operators.frames import alias_columns, run_concurrently, union_all
from winledger.quality import QualityError
from winledger.storage.warehouse import ANALYTICS, Warehouse

EXTRACTS = "extracts"
MANIFEST = "extract_manifest"

# Quoted values may contain line breaks, so the files are not splittable on read and their size must be capped.
_ROWS_PER_FILE = 1_000_000
_READ_OPTIONS = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    "lineSep": "\n",
    "recursiveFileLookup": True,
}


def export_extracts(warehouse: Warehouse) -> DataFrame:
    """Export the stored analytics tables and return a manifest computed by reading the files back.

    Empty strings are quoted and nulls are not, so they remain distinguishable. The manifest is stored
    with the files, and published only if every extract's checksum matches its source table.
    """
    folder = warehouse.path(EXTRACTS, uuid.uuid4().hex)

    def export_table(name: str) -> tuple[DataFrame, DataFrame]:
        df = warehouse.read(ANALYTICS, name)
        path = f"{folder}/{name}"
        _write_csv(df, path)
        return _compute_manifest_stats(name, df, path), _compute_manifest_stats(
            name, read_extract(warehouse.spark, path, df.schema), path
        )

    expected_df, actual_df = map(
        union_all,
        zip(
            *run_concurrently(partial(export_table, name) for name in ANALYTICS_TABLES)
        ),
    )

    def validate_and_write_manifest(manifest: DataFrame) -> None:
        if (
            mismatch := expected_df.exceptAll(manifest)
            .union(manifest.exceptAll(expected_df))
            .first()
        ):
            raise QualityError(
                f"the extract of {mismatch.table_name} for {mismatch.regional_office!r} differs from the table"
            )
        manifest.write.json(f"{folder}/manifest")

    return warehouse.store(
        ANALYTICS, MANIFEST, actual_df, validate_and_write_manifest
    ).drop("folder", "checksum")


def read_extract(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the CSV files of one extract, or of all extracts of a table."""
    # Unquoted empty fields are always null. A `nullValue` that never occurs stops quoted empty strings becoming null.
    return (
        spark.read.schema(schema)
        .options(**_READ_OPTIONS, nullValue=uuid.uuid4().hex)
        .csv(folder)
    )


def _write_csv(df: DataFrame, folder: str) -> None:
    trim_options = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    writer = (
        df.withColumn("office", _office_folder())
        .hint("rebalance", "office")
        .write.partitionBy("office")
    )
    writer.options(
        **trim_options,
        header=True,
        escape='"',
        lineSep="\n",
        maxRecordsPerFile=_ROWS_PER_FILE,
    ).csv(folder)


def _office_folder() -> Column:
    """Build a readable partition folder name that is unique per office on any file system."""
    slug = F.regexp_replace(F.left("regional_office", F.lit(40)), "[^A-Za-z0-9]", "")
    return F.coalesce(
        F.concat(slug, F.lit("-"), F.md5("regional_office")), F.lit("none")
    )


def _compute_manifest_stats(table_name: str, df: DataFrame, folder: str) -> DataFrame:
    string_columns = [F.col(column) for column, dtype in df.dtypes if dtype == "string"]
    null_flags = [F.isnull(column) for column in df.columns]
    stats_df = df.groupBy(F.lit(table_name).alias("table_name"), "regional_office").agg(
        *alias_columns(
            row_count=F.count("*"),
            null_values=F.sum(sum(is_null.cast("long") for is_null in null_flags)),
            blank_values=F.sum(
                sum(column.eqNullSafe("").cast("long") for column in string_columns)
            ),
            text_length=sum(total(F.length(column)) for column in string_columns),
            won_revenue=(
                total("total_revenue")
                if "total_revenue" in df.columns
                else won_revenue()
            ),
            checksum=F.sum(F.xxhash64(*df.columns, *null_flags).cast("decimal(20,0)")),
        )
    )
    return stats_df.withColumn(
        "folder", F.concat(F.lit(f"{folder}/office="), _office_folder())
    )
