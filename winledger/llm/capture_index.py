"""A two-level index from URLs to the locations of their WARC records.

Captures are sorted by a key that starts with the reversed host, so that a site and its subdomains
are adjacent. The sorted lines are stored in gzip blocks, and a sparse directory holds each block's
first key and byte range. A lookup binary searches the directory, then reads and searches only the
blocks that may contain the key.
"""

import json
import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from winledger.llm.columns import let
from winledger.llm.members import LOCATION_SCHEMA, read_members, write_members
from winledger.storage.files import HadoopPath

# Both limits cap the directory size: longer keys are truncated with a hash suffix, and blocks grow to fit the count.
_MAX_KEY_CHARS = 200
_MAX_BLOCKS = 500_000
_URL_PATTERN = r"(?s)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*+@)?([^/?#]*?)(?::(\d*))?(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?\z"


def url_key(url: Column) -> Column:
    """Build a SURT-style sort key for a URL, such as `com,example,blog)/a?x=1&y=2`. A null URL maps to `)/`.

    Ignores case, scheme, user info, `www.`, ports 80 and 443, query parameter order and the fragment.
    Keys that are too long or not printable ASCII are truncated, sanitized and suffixed with an MD5 hash.
    """
    normalized_url = F.lower(F.trim(F.coalesce(url, F.lit(""))))
    host, port, path, query = (
        F.regexp_extract(normalized_url, _URL_PATTERN, group) for group in (1, 2, 3, 4)
    )
    key = F.concat(
        F.array_join(
            F.reverse(F.split(F.regexp_replace(host, r"^www\d*\.|\.$", ""), r"\.")), ","
        ),
        F.when(port.isin("", "80", "443"), "").otherwise(F.concat(F.lit(":"), port)),
        F.lit(")"),
        F.when(path == "", "/").otherwise(path),
        F.when(query == "", "").otherwise(
            F.concat(F.lit("?"), F.array_join(F.sort_array(F.split(query, "&")), "&"))
        ),
    )

    def sanitize_key(full_key: Column) -> Column:
        prefix = F.regexp_replace(
            F.left(full_key, F.lit(_MAX_KEY_CHARS)), "[^!-~]", "_"
        )
        return F.when(prefix == full_key, full_key).otherwise(
            F.concat(prefix, F.lit("#"), F.md5(full_key))
        )

    return let(key, sanitize_key)


@dataclass(frozen=True)
class CaptureIndex:
    """A capture index stored in `folder`. Lookups return `key`, `page_id` and the record's location."""

    spark: SparkSession
    folder: str

    @classmethod
    def build(
        cls, captures: DataFrame, folder: str, block_lines: int = 256
    ) -> "CaptureIndex":
        """Index the output of `write_archives`. `folder` must not already contain an index.

        Captures of one URL can span multiple blocks and tasks. The directory is
        written last, so an index is either complete or absent.
        """
        spark = captures.sparkSession
        blocks_folder = HadoopPath(spark, f"{folder}/blocks").absolute()
        lines_per_block = max(block_lines, math.ceil(captures.count() / _MAX_BLOCKS))

        def write_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            lines = (line for batch in batches for line in batch["line"].to_pylist())
            blocks = (
                (
                    pa.record_batch({"first_key": [_parse_line_key(block[0])]}),
                    ["".join(block).encode()],
                )
                for block in iter(lambda: list(islice(lines, lines_per_block)), [])
            )
            return write_members(blocks, blocks_folder, ".cdx.gz", 1 << 30)

        capture_json = F.to_json(F.struct("page_id", "file", "offset", "length"))
        lines = captures.select(
            F.concat(
                url_key(F.col("url")), F.lit(" "), capture_json, F.lit("\n")
            ).alias("line")
        )
        directory_df = lines.orderBy("line").mapInArrow(
            write_blocks, f"first_key string, {LOCATION_SCHEMA}"
        )
        directory_df.withColumn("block", F.monotonically_increasing_id()).write.parquet(
            f"{folder}/directory"
        )
        return cls(spark, folder)

    def find(self, urls: DataFrame) -> DataFrame:
        """Look up captures by the key of each `url`, returning each capture once."""
        return self.find_ranges(
            urls.select(url_key(F.col("url")).alias("low")).withColumn(
                "high", F.col("low")
            )
        )

    def find_sites(self, urls: DataFrame) -> DataFrame:
        """Return the captures for the host of each `url`, including its subdomains."""
        host = F.substring_index(url_key(F.col("url")), ")", 1)
        bounds = {
            "low": F.concat(host, F.lit(")")),
            "high": F.concat(host, F.lit(",\x7f")),
        }
        return self.find_ranges(urls.select("url").withColumns(bounds))

    def find_ranges(self, key_ranges: DataFrame) -> DataFrame:
        """Return the captures in each distinct key range from `low` to `high`, inclusive."""
        directory_df = self.spark.read.parquet(f"{self.folder}/directory")
        entries = directory_df.select("block", "first_key").toArrow().sort_by("block")
        directory_broadcast = self.spark.sparkContext.broadcast(entries.to_pydict())

        def locate_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            block_ids = directory_broadcast.value["block"]
            first_keys = directory_broadcast.value["first_key"]
            for batch in batches:
                ranges_by_block = {}
                for bounds in zip(batch["low"].to_pylist(), batch["high"].to_pylist()):
                    # Start one block earlier, since the preceding block may end with a matching key.
                    start = max(bisect_left(first_keys, bounds[0]) - 1, 0)
                    for block_id in block_ids[
                        start : bisect_right(first_keys, bounds[1])
                    ]:
                        ranges_by_block.setdefault(block_id, []).append(bounds)
                if ranges_by_block:
                    yield pa.record_batch(
                        {
                            "block": list(ranges_by_block),
                            "ranges": list(ranges_by_block.values()),
                        }
                    )

        # Sorting clusters the ranges by block, so that each block is read once per batch of ranges.
        sorted_ranges_df = (
            key_ranges.select("low", "high").dropna().distinct().orderBy("low")
        )
        requests_df = sorted_ranges_df.mapInArrow(
            locate_blocks, "block long, ranges array<array<string>>"
        ).join(directory_df, "block")
        schema = StructType.fromDDL(f"key string, page_id long, {LOCATION_SCHEMA}")
        return read_members(
            requests_df, f"{self.folder}/blocks", _find_captures_in_block, schema
        )


def _parse_line_key(line: str) -> str:
    return line.partition(" ")[0]


def _find_captures_in_block(request: dict, block: bytes) -> Iterator[dict]:
    lines = block.decode().splitlines()
    keys = list(map(_parse_line_key, lines))
    for low, high in request["ranges"]:
        for index in range(bisect_left(keys, low), bisect_right(keys, high)):
            yield {"key": keys[index], **json.loads(lines[index].partition(" ")[2])}
