"""Versioned Parquet tables that follow the write-audit-publish pattern.

Spark writes each load to its own directory. A small, numbered manifest then lists the directories
that make up the table. Readers use the latest manifest, so they never see a partial load, and a job
that fails at any point leaves the previous version readable. Concurrent writers are not supported.
"""

import json
import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from winledger.operators.frames import create_literal_df
from winledger.storage.files import HadoopPath

BASE_PART = "whole"

# Each time this many batches have been appended, existing parts below this size are compacted into one.
_BATCHES_PER_COMPACTION = 24
_SMALL_PART_BYTES = 256 * 2**20


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot. `parts` maps part names to directories; `marks` holds commit metadata, such as the batch ID."""

    schema: StructType
    parts: Mapping[str, str] = field(default_factory=dict)
    marks: Mapping[str, Any] = field(default_factory=dict)
    number: int = 0


@dataclass(frozen=True)
class StagedFiles:
    """A Parquet directory written by this run, ready to move into a table. It may not exist if there are no rows."""

    folder: str
    schema: StructType


class Table:
    """A versioned Parquet table stored under `path`."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._last_seen = TableVersion(StructType())

    def current(self) -> TableVersion:
        """Return the latest published version, or an empty version 0 if there is none."""
        # Version numbers are contiguous, so an exponential search finds the latest without listing the directory.
        number, step = self._last_seen.number, 1
        while step:
            number, step = (
                (number + step, step * 2)
                if self._record(number + step).exists()
                else (number, step // 2)
            )
        if number != self._last_seen.number:
            self._last_seen = self.version(number)
        return self._last_seen

    def version(self, number: int) -> TableVersion:
        """Load a published version from its manifest."""
        manifest = json.loads(self._record(number).read_text())
        return TableVersion(
            StructType.fromJson(manifest["schema"]),
            manifest["parts"],
            manifest["marks"],
            number,
        )

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return self.current().number > 0

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.publish(TableVersion(schema, number=1))

    def read(
        self, version: TableVersion | None = None, parts: Collection[str] | None = None
    ) -> DataFrame:
        """Read a version (the current one by default), optionally limited to the given parts."""
        version = version or self.current()
        if not version.number:
            raise FileNotFoundError(f"no table has been published at {self.path}")
        paths = [
            self.data_path(folder)
            for name, folder in version.parts.items()
            if parts is None or name in parts
        ]
        if not paths:
            return create_literal_df(self.spark, [], version.schema)
        return self.spark.read.schema(version.schema).parquet(*paths)

    def draft(
        self,
        rows: DataFrame | StagedFiles,
        part_name: str = BASE_PART,
        keep_parts: Collection[str] = (),
        **marks: Any,
    ) -> TableVersion:
        """Write `rows` as one part of the next version, which is not visible to readers until published."""
        base_version = self.current()
        folder = uuid.uuid4().hex
        if isinstance(rows, DataFrame):
            rows.write.parquet(self.data_path(folder))
        elif (staged_path := HadoopPath(self.spark, rows.folder)).exists():
            staged_path.move_to(self.data_path(folder))
        else:
            create_literal_df(self.spark, [], rows.schema).write.parquet(
                self.data_path(folder)
            )
        parts = {name: base_version.parts[name] for name in keep_parts} | {
            part_name: folder
        }
        return TableVersion(rows.schema, parts, marks, base_version.number + 1)

    def publish(self, version: TableVersion) -> None:
        """Commit a draft as the current version. Fails if another writer has published since it was drafted."""
        manifest = {
            "schema": version.schema.jsonValue(),
            "parts": version.parts,
            "marks": version.marks,
        }
        self._record(version.number).create_text(json.dumps(manifest))
        self._last_seen = version

    def replace(self, rows: DataFrame, **marks: Any) -> None:
        """Overwrite the table with `rows`, which may be derived from the table itself."""
        self.publish(self.draft(rows, **marks))

    def replace_parts(
        self,
        rows: DataFrame,
        part_col: Column,
        names: Collection[str] = (),
        **marks: Any,
    ) -> None:
        """Overwrite the parts in `names` and publish the new version. See `draft_parts`."""
        self.publish(self.draft_parts(rows, part_col, names, **marks))

    def draft_parts(
        self,
        rows: DataFrame,
        part_col: Column,
        names: Collection[str] = (),
        **marks: Any,
    ) -> TableVersion:
        """Draft a version that replaces the parts in `names` with `rows`, without rewriting other parts.

        `part_col` gives each row's part name (letters, digits and hyphens). Parts left empty are dropped.
        """
        base_version = self.current()
        folder = uuid.uuid4().hex
        rows.withColumn("part", part_col).write.partitionBy("part").parquet(
            self.data_path(folder)
        )
        parts = {
            name: part_folder
            for name, part_folder in base_version.parts.items()
            if name not in names
        }
        for partition_dir in HadoopPath(
            self.spark, self.data_path(f"{folder}/part=*")
        ).matching_names():
            parts[partition_dir.removeprefix("part=")] = f"{folder}/{partition_dir}"
        return TableVersion(rows.schema, parts, marks, base_version.number + 1)

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch is already committed, in which case a retry must skip the write."""
        return self.current().marks.get("batch", -1) >= batch_id

    def append(self, rows: DataFrame | StagedFiles, batch_id: int) -> None:
        """Append a batch idempotently: retrying a committed batch is a no-op."""
        if self.has_batch(batch_id):
            return
        if batch_id % _BATCHES_PER_COMPACTION == 0:
            self._merge_small_parts()
        self.publish(
            self.draft(rows, f"batch-{batch_id}", self.current().parts, batch=batch_id)
        )

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows of `batch_id`, which must be the most recently appended batch."""
        return self.read(parts=[f"batch-{batch_id}"])

    def read_other_batches(self, batch_id: int) -> DataFrame:
        """Read all rows except those of `batch_id`, which must be the most recently appended batch."""
        version = self.current()
        return self.read(version, version.parts.keys() - {f"batch-{batch_id}"})

    def part_sizes(self, version: TableVersion) -> dict[str, int]:
        """Return the size in bytes of each part of a version."""
        return {
            name: HadoopPath(self.spark, self.data_path(folder)).size()
            for name, folder in version.parts.items()
        }

    def unused_folders(self) -> list[str]:
        """List directories used only by old versions or unpublished drafts. Deleting them is left to the operator."""
        referenced_folders = {
            folder.partition("/")[0] for folder in self.current().parts.values()
        }
        all_folders = HadoopPath(self.spark, self.data_path("*")).matching_names()
        return [
            self.data_path(folder)
            for folder in all_folders
            if folder not in referenced_folders
        ]

    def data_path(self, folder: str) -> str:
        """Return the full path of a data directory referenced by a version."""
        return f"{self.path}/data/{folder}"

    def _merge_small_parts(self) -> None:
        version = self.current()
        small_parts = {
            name
            for name, size in self.part_sizes(version).items()
            if size < _SMALL_PART_BYTES
        }
        if len(small_parts) > 1:
            rows = self.read(version, small_parts).hint("rebalance")
            large_parts = version.parts.keys() - small_parts
            self.publish(
                self.draft(
                    rows, f"merged-{version.number}", large_parts, **version.marks
                )
            )

    def _record(self, number: int) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/versions/{number:08d}.json")
