"""Readers for the CRM's CSV exports, stored as `<source_dir>/<export>/<file>`.

A file produced by parallel writers may instead arrive as part files in a Hive-style partition layout:
`<source_dir>/source_table=<export>/file_name=<file>/first_line=<number>/<any name>`. The parts form one
logical file, with a single header in the part that starts at line 1. All parts must arrive together.

Spark's CSV source silently repairs malformed quoting and drops blank lines. A load has to account
for every line, so files are read as text, and each line is validated against its export's declared
all-string schema before it lands. Large files are still split across tasks.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from winledger.sources.parquet import MAX_FILE_AGE_OPTIONS
from winledger.sources.schemas import EXPORT_MAX_LENGTHS, EXPORTS, SCHEMAS
from winledger.storage.files import HadoopPath, escape_glob

SKIPPED = "skipped"
LANDED = "landed"
FILE_KEY = ["source_table", "file_name"]

_LINE_SCHEMA = "value string"
_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}
_SOURCE_FILE_SCHEMA = (
    "source_table string, file_name string, path string, has_header boolean"
)
_FILE_PARTITION_PATTERN = (
    r"\A(source_table=([^/]+)/file_name=([^/]+))/first_line=(-?[0-9]+)/"
)
# The placeholder for an empty partition value, and the commit markers that a write leaves next to its files.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_COMMIT_MARKERS = ("_SUCCESS", "_temporary")

# Possessive quantifiers prevent backtracking, so a line of any length is validated in one pass.
_CSV_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_VALID_CSV_LINE_PATTERN = (
    rf"\A(?:{_CSV_FIELD_PATTERN})(?:,(?:{_CSV_FIELD_PATTERN}))*+\z"
)


def read_lines(
    spark: SparkSession, source_dir: str, paths: Iterable[str] | None = None
) -> DataFrame:
    """Read the lines of all export files in `source_dir`, or only of the given `paths` from `list_files`."""
    input_paths = (
        [source_dir]
        if paths is None
        else [f"{source_dir}/{escape_glob(path)}" for path in paths]
    )
    return _add_origin_columns(
        spark.read.format("text")
        .schema(_LINE_SCHEMA)
        .options(**_TEXT_OPTIONS)
        .load(input_paths),
        source_dir,
    )


def stream_lines(
    spark: SparkSession, source_dir: str, export: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Stream the lines of one export's files. Each path is read once, even if the file is redelivered."""
    reader = (
        spark.readStream.format("text")
        .schema(_LINE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
    )
    export_glob = f"{source_dir}/{{{export},source_table={export}}}"
    return _add_origin_columns(
        reader.options(**_TEXT_OPTIONS, **MAX_FILE_AGE_OPTIONS).load(export_glob),
        source_dir,
    )


def list_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the `source_table`, `file_name` and `path` of every non-empty export file without reading it."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(source_dir)
    )
    parse_origin = _make_origin_parser(spark, source_dir)

    def parse_file_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pylist(list(map(parse_origin, batch[0].to_pylist())))
            for batch in batches
        )

    file_metadata = files.select("_metadata.file_path").mapInArrow(
        parse_file_paths, _SOURCE_FILE_SCHEMA
    )
    return file_metadata.select(*FILE_KEY, "path").distinct()


def unread_files(spark: SparkSession, source_dir: str) -> list[str]:
    """List the paths in `source_dir` that Spark skips for a `_` or `.` prefix, excluding commit markers."""
    return [
        path
        for path in HadoopPath(spark, source_dir).hidden_below()
        if path.rpartition("/")[2] not in _COMMIT_MARKERS
    ]


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into `fields` and assign an `outcome`: `SKIPPED`, `LANDED` or a rejection reason.

    Headers and blank lines are skipped. Landed lines keep their fields and have a null `line_text`.
    """
    line = F.col("line_text")
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_CSV_FIELD_PATTERN}),")
    )
    fields = F.when(~line.contains('"'), F.split(line, ","))
    fields = fields.when(
        line.rlike(_VALID_CSV_LINE_PATTERN), F.transform(quoted_fields, _unquote_field)
    )
    export_outcomes = [
        F.when(F.col("source_table") == export, _build_outcome_column(export))
        for export in EXPORTS
    ]
    outcome = F.coalesce(
        F.when(F.col("is_header") | (F.trim(line) == ""), SKIPPED),
        *export_outcomes,
        F.lit("unknown_source"),
    )
    classified = lines.withColumn("fields", fields).withColumn("outcome", outcome)
    return classified.select(
        *FILE_KEY,
        F.when(F.col("outcome") != LANDED, line).alias("line_text"),
        "fields",
        "outcome",
    )


def build_landing_exprs() -> list[str]:
    """Build `selectExpr` expressions to extract all export columns from classified lines. Empty fields become null."""
    when_clauses = {}
    for export in EXPORTS:
        for index, name in enumerate(SCHEMAS[export].names):
            when_clauses[name] = (
                f"{when_clauses.get(name, '')} WHEN '{export}' THEN {index}"
            )
    return [
        f"if(outcome = '{LANDED}', nullif(get(fields, CASE source_table {clauses} END), ''), NULL) AS {name}"
        for name, clauses in when_clauses.items()
    ]


def _make_origin_parser(spark: SparkSession, source_dir: str) -> Callable[[str], dict]:
    """Return a function that parses a file URI into the fields of `_SOURCE_FILE_SCHEMA`.

    The export name comes from the first directory under `source_dir`.
    """
    root_depth = len(re.findall("[^/]+", HadoopPath(spark, source_dir).absolute()))

    def parse_origin(uri: str) -> dict:
        relative_path = "/".join(re.findall("[^/]+", unquote(uri))[root_depth:])
        if match := re.match(_FILE_PARTITION_PATTERN, relative_path):
            export, name = (
                "" if value == _HIVE_DEFAULT_PARTITION else unquote(value)
                for value in match.group(2, 3)
            )
            return {
                "source_table": export,
                "file_name": name,
                "path": match[1],
                "has_header": match[4] == "1",
            }
        export, _, name = (
            relative_path.partition("/")
            if "/" in relative_path
            else ("", "", relative_path)
        )
        return {
            "source_table": export,
            "file_name": name,
            "path": relative_path,
            "has_header": True,
        }

    return parse_origin


def _add_origin_columns(raw_lines: DataFrame, source_dir: str) -> DataFrame:
    """Add `source_table`, `file_name` and `is_header` to each line.

    A task reads its splits sequentially, so the header is the first row of a file's first split.
    Detecting it from row order avoids a shuffle, join or second pass.
    """
    parse_origin = _make_origin_parser(raw_lines.sparkSession, source_dir)

    def annotate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen_uris = set()
        for batch in batches:
            uris = batch["file_path"].dictionary_encode()
            files = pa.RecordBatch.from_pylist(
                list(map(parse_origin, uris.dictionary.to_pylist()))
            )
            first_split_rows = np.flatnonzero(batch["file_block_start"].to_numpy() == 0)
            is_header = np.zeros(batch.num_rows, bool)
            for file_index, first_row in zip(
                *np.unique(uris.indices.to_numpy()[first_split_rows], return_index=True)
            ):
                uri = uris.dictionary[file_index].as_py()
                is_header[first_split_rows[first_row]] = (
                    files["has_header"][file_index].as_py() and uri not in seen_uris
                )
                seen_uris.add(uri)
            file_keys = files.select(FILE_KEY).take(uris.indices)
            yield file_keys.append_column(
                "is_header", pa.array(is_header)
            ).append_column("value", batch["value"])

    with_metadata = raw_lines.select(
        "value", "_metadata.file_path", "_metadata.file_block_start"
    )
    annotated = with_metadata.mapInArrow(
        annotate_batches,
        f"source_table string, file_name string, is_header boolean, {_LINE_SCHEMA}",
    )
    line_expr = (
        r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line_text"
    )
    return annotated.selectExpr(*FILE_KEY, "is_header", line_expr)


def _unquote_field(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def _build_outcome_column(export: str) -> Column:
    max_lengths = EXPORT_MAX_LENGTHS[export].values()
    is_too_long = " OR ".join(
        f"length(get(fields, {index})) > {limit}"
        for index, limit in enumerate(max_lengths)
    )
    return (
        F.when(F.isnull("fields"), "bad_quoting")
        .when(F.size("fields") != len(max_lengths), "wrong_field_count")
        .when(F.expr(is_too_long), "value_too_long")
        .otherwise(LANDED)
    )
