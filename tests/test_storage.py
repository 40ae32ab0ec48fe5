"""Tests for table publishing, appends, upserts and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import to_sorted_rows
from winledger.operators.frames import create_literal_df
from winledger.storage.scratch import (
    CHECKPOINT_DIR_KEY,
    ScratchTable,
    materialize,
    remove_own_folders,
    get_shared_dir,
)
from winledger.storage.tables import BASE_PART, Table
from winledger.storage.upserts import KeyedTable
from winledger.storage.warehouse import RAW, STAGING, Warehouse


@pytest.fixture
def table(warehouse):
    return warehouse.table(STAGING, "things")


@pytest.fixture
def things(spark):
    return lambda *rows: create_literal_df(spark, rows, "key string, value int")


def test_unpublished_table_cannot_be_read(table, things):
    table.draft(things(("a", 1)))
    with pytest.raises(FileNotFoundError):
        table.read()


def test_failed_write_preserves_previous_version(table, things):
    table.replace(things(("a", 1), ("b", 2)))
    with pytest.raises((PySparkException, Py4JJavaError)):
        table.replace(
            table.read().withColumn(
                "value", F.expr("if(key = 'b', raise_error('lost'), 0)")
            )
        )
    assert to_sorted_rows(table.read()) == [("a", 1), ("b", 2)]


def test_reader_keeps_snapshot_when_table_is_replaced(table, things):
    table.replace(things(("a", 1)))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("value", F.col("value") + 1))
    assert (to_sorted_rows(snapshot_df), to_sorted_rows(table.read())) == (
        [("a", 1)],
        [("a", 2)],
    )


def test_second_concurrent_writer_fails_to_publish(table, things):
    first_draft = table.draft(things(("a", 1)))
    second_draft = table.draft(things(("b", 2)))
    table.publish(first_draft)
    with pytest.raises(FileExistsError):
        table.publish(second_draft)
    assert to_sorted_rows(table.read()) == [("a", 1)]


def test_batch_append_is_idempotent(table, things):
    for batch_id in (0, 1, 1, 0, 2):
        table.append(things(("a", batch_id)), batch_id)
    assert to_sorted_rows(table.read()) == [("a", 0), ("a", 1), ("a", 2)]
    assert to_sorted_rows(table.read_batch(2)) == [("a", 2)]
    assert to_sorted_rows(table.read_other_batches(2)) == [("a", 0), ("a", 1)]


def test_appended_batches_are_compacted(spark, table, things):
    for batch_id in range(26):
        table.append(things(("a", batch_id)), batch_id)
    reopened = Table(spark, table.path)
    assert to_sorted_rows(reopened.read()) == [
        ("a", batch_id) for batch_id in range(26)
    ]
    assert len(reopened.current().parts) == 3 and reopened.has_batch(25)


def test_superseded_folders_are_listed_but_not_deleted(warehouse, table, things):
    table.replace(things(("a", 1)))
    first_version = table.current()
    table.replace(things(("a", 2)))
    assert warehouse.unused_folders() == [
        table.data_path(first_version.parts[BASE_PART])
    ]
    assert to_sorted_rows(table.read(first_version)) == [("a", 1)]


def test_partition_overwrite_preserves_files_of_other_partitions(table, things):
    table.replace_parts(things(("a", 1), ("b", 2), ("c", 3)), F.col("key"))
    parts_before = table.current().parts
    table.replace_parts(things(("a", 9), ("d", 4)), F.col("key"), ["a", "b", "d"])
    assert to_sorted_rows(table.read()) == [("a", 9), ("c", 3), ("d", 4)]
    assert dict(table.current().parts.items() & parts_before.items()).keys() == {"c"}


@pytest.mark.parametrize("fold_share, folds", [(0, True), (1_000, False)])
def test_compaction_preserves_upsert_results(table, things, fold_share, folds):
    keyed = KeyedTable(table, ["key"], max_updates=2, fold_share=fold_share)
    keyed.replace(things(("a", 1), ("a", 2), ("b", 3), ("b", 3), (None, 4)))
    initial_base_part = table.current().parts[BASE_PART]
    for batch_id, rows in enumerate(
        [[("a", 9), ("c", 9)], [(None, 8)], [("c", 7)], [("a", 6)]]
    ):
        keyed.upsert(things(*rows), batch=batch_id)
        assert table.has_batch(batch_id) and len(table.current().parts) <= 3
    assert to_sorted_rows(keyed.read()) == [
        ("a", 6),
        ("b", 3),
        ("b", 3),
        ("c", 7),
        (None, 8),
    ]
    assert to_sorted_rows(
        keyed.rows_for(things(("c", 0), (None, 0), ("x", 0)).select("key"))
    ) == [("c", 7), (None, 8)]
    assert (table.current().parts[BASE_PART] != initial_base_part) == folds


def test_catalog_reflects_overwrites_schema_changes_and_appends(
    spark, warehouse, things
):
    table_name = f"{warehouse.prefix}{STAGING}.things"
    warehouse.store(STAGING, "things", things(("a", 1)))
    assert to_sorted_rows(
        spark.sql(f"SELECT key, value FROM {table_name.upper()}")
    ) == [("a", 1)]
    warehouse.store(STAGING, "things", things(("b", 2)).withColumn("extra", F.lit(5)))
    assert to_sorted_rows(spark.sql(f"SELECT key, extra FROM {table_name}")) == [
        ("b", 5)
    ]
    for batch_id in range(2):
        warehouse.append(RAW, "log", things(("c", batch_id)), batch_id)
    assert to_sorted_rows(spark.table(f"{warehouse.prefix}{RAW}.log")) == [
        ("c", 0),
        ("c", 1),
    ]


def test_delete_keeps_rows_where_predicate_is_null(warehouse, things):
    warehouse.replace_all(RAW, {"things": things(("A", 1), ("key", 2), (None, 3))})
    for _ in range(2):
        warehouse.delete_where(RAW, "things", F.col("key") == "key")
    assert to_sorted_rows(warehouse.read(RAW, "things")) == [("A", 1), (None, 3)]
    assert warehouse.table(RAW, "things").current().number == 2


def test_warehouse_rejects_invalid_prefix(spark, tmp_path):
    with pytest.raises(ValueError, match="prefix"):
        Warehouse(spark, str(tmp_path), prefix="a b")


def test_scratch_tables_use_shared_dir_and_delete_only_their_own_files(spark):
    shared_dir = Path(spark.conf.get(CHECKPOINT_DIR_KEY))
    paths_before = set(shared_dir.iterdir())
    with ScratchTable(spark.range(5), top=F.max("id")) as scratch:
        assert scratch.measures == {"top": 4}
        assert all(str(shared_dir) in file for file in scratch.rows.inputFiles())
    assert set(shared_dir.iterdir()) == paths_before


def test_cleanup_preserves_folders_of_other_processes(spark):
    other_process_dir = (
        Path(spark.conf.get(CHECKPOINT_DIR_KEY)) / "winledger-of-another-process"
    )
    other_process_dir.mkdir()
    materialize(spark.range(5))
    remove_own_folders()
    assert list(other_process_dir.parent.glob("winledger-*")) == [other_process_dir]


def test_cluster_session_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(cluster_session)
