"""Read and write multi-member gzip files from Spark tasks using PyArrow filesystems.

The directory can be any URI that PyArrow can open on the executors: a shared mount, HDFS or an object store.
"""

import gzip
import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from winledger.llm.batches import lengths_to_offsets
from winledger.storage.files import HadoopPath

LOCATION_SCHEMA = "file string, offset long, length long"
# One task reads all requested members in a file region of this size, and buffers about this many bytes.
_REGION_BYTES = 1 << 20


def write_members(
    groups: Iterator[tuple[pa.RecordBatch, list[bytes]]],
    directory: str,
    suffix: str,
    target_file_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Write one gzip member per row of each group, and yield the rows with the `LOCATION_SCHEMA` columns added.

    Rolls over to a new file after `target_file_bytes`. Rows are yielded only once their file is closed.
    """
    for first_group in groups:
        filesystem, path = _resolve_filesystem(directory)
        filesystem.create_dir(path)
        filename = uuid.uuid4().hex + suffix
        bytes_written = 0
        pending_batches = []
        with filesystem.open_output_stream(
            f"{path}/{filename}", compression=None
        ) as file:
            for batch, contents in chain([first_group], groups):
                members = [
                    gzip.compress(content, compresslevel=4, mtime=0)
                    for content in contents
                ]
                offsets = bytes_written + lengths_to_offsets(list(map(len, members)))
                location_columns = [
                    pa.repeat(filename, len(members)),
                    offsets[:-1],
                    offsets[1:] - offsets[:-1],
                ]
                column_names = [*batch.column_names, "file", "offset", "length"]
                pending_batches.append(
                    pa.record_batch([*batch.columns, *location_columns], column_names)
                )
                bytes_written += file.write(b"".join(members))
                if bytes_written >= target_file_bytes:
                    break
        yield from pending_batches


def read_members(
    locations: DataFrame,
    directory: str,
    parse: Callable[[dict, bytes], Iterable[dict]],
    schema: StructType,
) -> DataFrame:
    """Call `parse` with each row of `locations` and its decompressed gzip member, and return the parsed rows."""
    directory, arrow_schema = HadoopPath(
        locations.sparkSession, directory
    ).absolute(), to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = _resolve_filesystem(directory)
        records, buffered_bytes = [], 0
        for filename, file_locations in groupby(
            (row for batch in batches for row in batch.to_pylist()),
            lambda row: row["file"],
        ):
            with filesystem.open_input_file(f"{path}/{filename}") as file:
                for location in file_locations:
                    content = gzip.decompress(
                        file.read_at(location["length"], location["offset"])
                    )
                    records.extend(parse(location, content))
                    buffered_bytes += len(content)
                    if buffered_bytes >= _REGION_BYTES:
                        yield pa.RecordBatch.from_pylist(records, arrow_schema)
                        records, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, arrow_schema)

    # Location rows are tiny relative to the data they reference, so fix the partition count to prevent coalescing.
    n_partitions = int(locations.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    regions = locations.repartition(
        n_partitions, "file", F.floor(F.col("offset") / _REGION_BYTES)
    )
    return regions.sortWithinPartitions("file", "offset").mapInArrow(
        read_partition, schema
    )


def _resolve_filesystem(directory: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        quote(directory, safe="/:@").replace("s3a://", "s3://", 1)
    )
