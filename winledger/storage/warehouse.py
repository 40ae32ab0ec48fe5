"""The warehouse: a directory of versioned tables organized into layers, with one catalog namespace per layer."""

import re
import uuid
from collections.abc import Callable, Iterable, Mapping
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from winledger.operators.frames import run_concurrently
from winledger.sources.schemas import MAX_LENGTH
from winledger.storage.files import HadoopPath
from winledger.storage.scratch import allocate_scratch_dir
from winledger.storage.tables import Table, TableVersion, StagedFiles

RAW = "raw_data"
STAGING = "staging_data"
ANALYTICS = "analytics_data"
QUALITY = "quality_data"
MODELS = "model_data"
LAYERS = (RAW, STAGING, ANALYTICS, QUALITY, MODELS)


class Warehouse:
    """Provides access to the tables under `root` for a single run.

    Published tables can also be queried by name, as in `analytics_data.sales_fact`. Use `prefix` to
    avoid namespace collisions between warehouses. Without a root, the warehouse is temporary and is
    stored in the shared checkpoint directory until the process exits.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, prefix: str = ""
    ) -> None:
        if not re.fullmatch(r"\w*", prefix, re.ASCII):
            raise ValueError(
                f"a namespace prefix holds letters, digits and underscores, not {prefix!r}"
            )
        self.spark = spark
        self.root = HadoopPath(spark, root or allocate_scratch_dir(spark)).absolute()
        self.prefix = prefix if root else f"trial_{uuid.uuid4().hex[:12]}_{prefix}"
        self.loaded_at = datetime.now(timezone.utc)
        self._tables: dict[str, Table] = {}

    def path(self, layer: str, name: str) -> str:
        """Return the directory of a table, model or streaming checkpoint."""
        return f"{self.root}/{layer}/{name}"

    def table(self, layer: str, name: str) -> Table:
        """Return a handle to a table, whether or not it has been published yet."""
        path = self.path(layer, name)
        return self._tables.setdefault(path, Table(self.spark, path))

    def read(self, layer: str, name: str) -> DataFrame:
        """Read the current version of a table without its `loaded_at` column."""
        return self.table(layer, name).read().drop("loaded_at")

    def stamped(self, rows: DataFrame) -> DataFrame:
        """Add the `loaded_at` timestamp, which is the same for every write in a run."""
        return rows.withColumn("loaded_at", F.lit(self.loaded_at))

    def store(
        self,
        layer: str,
        name: str,
        rows: DataFrame,
        audit: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Overwrite a derived table, adding `loaded_at`, and read it back. `audit` may raise to block publishing."""
        table = self.table(layer, name)
        draft = table.draft(self.stamped(rows))
        written_rows = table.read(draft).drop("loaded_at")
        if audit:
            audit(written_rows)
        self.publish(layer, name, draft)
        return written_rows

    def replace_all(
        self, layer: str, tables: Mapping[str, DataFrame | StagedFiles]
    ) -> None:
        """Overwrite tables concurrently with the data as given, publishing only after all writes succeed."""
        drafts = run_concurrently(
            partial(self.table(layer, name).draft, rows)
            for name, rows in tables.items()
        )
        for name, draft in zip(tables, drafts):
            self.publish(layer, name, draft)

    def append(
        self, layer: str, name: str, rows: DataFrame | StagedFiles, batch_id: int
    ) -> None:
        """Append a batch to a table idempotently and update the catalog."""
        self.table(layer, name).append(rows, batch_id)
        self.register(layer, name)

    def delete_where(self, layer: str, name: str, condition: Column) -> None:
        """Delete the rows that match `condition`. Rows where it evaluates to null are kept."""
        table = self.table(layer, name)
        version = table.current()
        rows = table.read(version)
        if not rows.filter(condition).isEmpty():
            self.publish(
                layer,
                name,
                table.draft(rows.filter(~condition.eqNullSafe(True)), **version.marks),
            )

    def publish(self, layer: str, name: str, draft: TableVersion) -> None:
        """Commit a draft as the table's current version and update the catalog."""
        self.table(layer, name).publish(draft)
        self.register(layer, name, draft)

    def register(
        self, layer: str, name: str, version: TableVersion | None = None
    ) -> str:
        """Create or update a table's catalog entry to point at its current files. Return its qualified name."""
        version = version or self.table(layer, name).current()
        qualified_name = self.catalog_name(layer, name)
        sql = self.spark.sql
        folders = list(version.parts.values()) or ["none"]
        glob_pattern = (
            folders[0] if len(folders) == 1 else "{" + ",".join(folders) + "}"
        )
        location = _quote_sql_string(self.table(layer, name).data_path(glob_pattern))
        if self.spark.catalog.tableExists(qualified_name):
            existing_columns = self.spark.table(qualified_name).columns
            if new_columns := [
                column
                for column in version.schema
                if column.name not in existing_columns
            ]:
                sql(
                    f"ALTER TABLE {qualified_name} ADD COLUMNS ({_build_column_ddl(new_columns)})"
                )
            sql(f"ALTER TABLE {qualified_name} SET LOCATION {location}")
        else:
            self._create_namespace(layer)
            sql(
                f"CREATE TABLE {qualified_name} ({_build_column_ddl(version.schema)}) USING parquet LOCATION {location}"
            )
        return qualified_name

    def create_view(self, layer: str, name: str, query: str) -> None:
        """Create or replace a catalog view over registered tables."""
        self._create_namespace(layer)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.catalog_name(layer, name)} AS {query}"
        )

    def catalog_name(self, layer: str, name: str) -> str:
        """Return the qualified table name to use in SQL."""
        return f"{self.prefix}{layer}.{name}"

    def unused_folders(self) -> list[str]:
        """List data directories no current version references. A retention job may delete them while no load runs."""
        return [
            folder
            for layer in LAYERS
            for name in HadoopPath(self.spark, self.path(layer, "*")).matching_names()
            for folder in self.table(layer, name).unused_folders()
        ]

    def _create_namespace(self, layer: str) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.prefix}{layer} LOCATION {_quote_sql_string(f'{self.root}/{layer}')}"
        )


def _build_column_ddl(columns: Iterable[StructField]) -> str:
    def get_sql_type(column: StructField) -> str:
        max_length = column.metadata.get(MAX_LENGTH)
        return (
            f"VARCHAR({max_length})" if max_length else column.dataType.simpleString()
        )

    return ", ".join(f"`{column.name}` {get_sql_type(column)}" for column in columns)


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
