"""Intermediate tables in the cluster's shared checkpoint directory.

A result that is reused, or that feeds the next step of an iteration, is written as Parquet.
This truncates its lineage, survives executor loss and gives the optimizer accurate size statistics.
"""

import atexit
import contextlib
import tempfile
import uuid
from collections.abc import Iterator
from contextvars import ContextVar

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, SparkSession

from winledger.operators.frames import alias_columns
from winledger.storage.files import HadoopPath

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Scratch directories created by this process; cleanup never deletes anything else.
_process_scratch_dirs: dict[str, HadoopPath] = {}
_scratch_tables: ContextVar[list["ScratchTable"]] = ContextVar("temporaries")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="winledger-"))
    return sc.getCheckpointDir()


def allocate_scratch_dir(spark: SparkSession) -> str:
    """Return a unique scratch path under the shared directory, registered for cleanup at process exit."""
    path = f"{get_shared_dir(spark)}/winledger-{uuid.uuid4().hex}"
    _process_scratch_dirs[path] = HadoopPath(spark, path)
    return path


@atexit.register
def remove_own_folders() -> None:
    """Delete all scratch directories created by this process.

    Runs at exit. A long-lived session may call it once no earlier result or running stream is needed.
    """
    with contextlib.suppress(Py4JError, OSError):
        while _process_scratch_dirs:
            _process_scratch_dirs.popitem()[1].remove()


class ScratchTable:
    """A DataFrame materialized as Parquet in its own scratch directory.

    `rows` reads it back. `measures` holds the values of the given aggregates over all rows.
    When used as a context manager, it deletes its files on exit.
    """

    def __init__(self, frame: DataFrame, **measures: Column) -> None:
        spark = frame.sparkSession
        self._path = allocate_scratch_dir(spark)
        frame.write.parquet(self._path)
        self.rows = spark.read.schema(frame.schema).parquet(self._path)
        self.measures = (
            self.rows.agg(*alias_columns(**measures)).collect()[0].asDict()
            if measures
            else {}
        )

    def discard(self) -> None:
        """Delete the table's files immediately; `rows` must not be used afterwards."""
        _process_scratch_dirs.pop(self._path).remove()

    def __enter__(self) -> "ScratchTable":
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self.discard()


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, so it can be reused without recomputation."""
    table = ScratchTable(frame)
    _scratch_tables.get([]).append(table)
    return table.rows


@contextlib.contextmanager
def temporaries() -> Iterator[None]:
    """On exit, delete the tables materialized inside the block. The block must write out its own result."""
    token = _scratch_tables.set([])
    try:
        yield
    finally:
        for table in _scratch_tables.get():
            table.discard()
        _scratch_tables.reset(token)


@contextlib.contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for one job's writes and unpersist it on exit. Lost blocks are recomputed from lineage."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
