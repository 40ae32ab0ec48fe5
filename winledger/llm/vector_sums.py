"""Element-wise summation of large per-task integer vectors, such as hashed count tables."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEGMENT_SCHEMA = "segment long, packed binary"
SEGMENT_SIZE = 1 << 16
_FAN_IN = 512


def encode_segments(values: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Encode an integer vector as one compressed row per segment, skipping all-zero segments."""
    for segment, start in enumerate(range(0, len(values), SEGMENT_SIZE)):
        if (cells := values[start : start + SEGMENT_SIZE]).any():
            yield pa.record_batch(
                {"segment": [segment], "packed": [_pack_byte_planes(cells)]}
            )


def _pack_byte_planes(cells: np.ndarray) -> bytes:
    """Serialize `cells` as their byte width followed by compressed byte planes. Counts rarely need more than two."""
    width = 8 if cells.min() < 0 else (int(cells.max()).bit_length() + 7) // 8
    planes = b"".join(
        (cells >> 8 * byte_index).astype(np.uint8).tobytes()
        for byte_index in range(width)
    )
    return bytes([width]) + zstandard.compress(planes, 1)


def unpacked(packed: bytes) -> np.ndarray:
    """Decode a packed segment into an int64 array."""
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    cells = planes[-1].astype(np.int64)
    for plane in planes[-2::-1]:
        cells <<= 8
        cells |= plane
    return cells


def sum_segments(segments: DataFrame) -> DataFrame:
    """Sum the per-task vectors by segment, using a two-level tree aggregation to limit fan-in."""

    def sum_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            total = sum(map(unpacked, batch["packed"].to_pylist()), total)
        yield pa.record_batch(
            {"segment": batch["segment"][:1], "packed": [_pack_byte_planes(total)]}
        )

    branches = segments.withColumn(
        "branch", F.floor(F.spark_partition_id() / _FAN_IN)
    ).groupBy("segment", "branch")
    return (
        branches.applyInArrow(sum_group, SEGMENT_SCHEMA)
        .groupBy("segment")
        .applyInArrow(sum_group, SEGMENT_SCHEMA)
    )
