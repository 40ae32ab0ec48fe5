"""Tests for the daily refresh and incremental file loads, including recovery from interruptions."""

import codecs
from unittest import mock

import pytest

from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    csv_lines,
    to_sorted_rows,
    stopping_before,
    write_export,
    write_sources,
)
from winledger.layers import raw
from winledger.layers.fact import sales_fact
from winledger.plans import refresh
from winledger.plans.file_loads import LEDGER_TABLE, audit_ledger, load_new_files
from winledger.plans.publishing import GATE_RESULTS_TABLE, build_fact_quality_gate
from winledger.quality import QualityError
from winledger.sources.schemas import EXPORT_MAX_LENGTHS, EXPORTS
from winledger.storage.warehouse import ANALYTICS, QUALITY, RAW, Warehouse

TABLES = generate_edge_case_tables()


def landed(export):
    """Return the rows expected after CSV ingestion: oversized rows are dropped and empty strings become null."""
    max_lengths = EXPORT_MAX_LENGTHS[export]
    valid_rows = [
        row
        for row in TABLES[export]
        if all(len(row[name] or "") <= max_lengths[name] for name in row)
    ]
    return [{name: value or None for name, value in row.items()} for row in valid_rows]


def reopen_warehouse(warehouse):
    return Warehouse(warehouse.spark, warehouse.root, warehouse.prefix)


@pytest.fixture
def exports(tmp_path):
    for export in EXPORTS:
        for part in range(2):
            write_export(
                tmp_path / "csv",
                export,
                f"{part}.csv",
                csv_lines(export, TABLES[export][part::2]),
            )
    return str(tmp_path / "csv")


@pytest.fixture
def landed_dir(tmp_path):
    return write_sources(
        tmp_path / "landed",
        quotas=TABLES["quotas"],
        **{export: landed(export) for export in EXPORTS},
    )


def test_catalog_declares_varchar_lengths_for_raw_tables(warehouse, exports):
    raw.ingest_csv(warehouse, exports)
    columns_df = warehouse.spark.sql(
        f"DESCRIBE {warehouse.prefix}{RAW}.products"
    ).select("col_name", "data_type")
    assert dict(columns_df.collect())["sales_price"] == "varchar(20)"


def test_interrupted_rebuild_resumes_and_new_input_rebuilds_only_downstream_tables(
    warehouse, exports
):
    raw.ingest_csv(warehouse, exports)
    with stopping_before("sales_fact"):
        refresh.rebuild(warehouse)
    assert not warehouse.table(ANALYTICS, "sales_fact").exists()

    analytics_tables = ["sales_fact", "quarterly_metrics_agg", "rep_performance_agg"]
    assert refresh.rebuild(reopen_warehouse(warehouse)) == analytics_tables
    assert refresh.rebuild(reopen_warehouse(warehouse)) == []
    assert {warehouse.table(RAW, export).current().number for export in EXPORTS} == {1}

    warehouse.replace_all(RAW, {"products": warehouse.read(RAW, "products")})
    assert refresh.rebuild(reopen_warehouse(warehouse)) == [
        "stg_products",
        *analytics_tables,
    ]


def test_fact_with_row_fanout_is_not_published(warehouse, exports):
    raw.ingest_csv(warehouse, exports)
    with mock.patch.object(
        refresh,
        "sales_fact",
        lambda deals, _: sales_fact(deals.union(deals.limit(1)), {}),
    ):
        with pytest.raises(QualityError, match="sales_fact"):
            refresh.rebuild(warehouse)
    assert not warehouse.table(ANALYTICS, "sales_fact").exists()


def test_failed_quality_gate_keeps_previous_fact_and_records_failed_check(
    warehouse, tmp_path
):
    def run_pipeline(product):
        write_export(tmp_path / "csv", "products", "a.csv", ["header", "Alpha,A,5"])
        write_export(
            tmp_path / "csv",
            "opportunities",
            "a.csv",
            ["header", f"1,,{product},,Engaging,,,"],
        )
        raw.ingest_csv(warehouse, str(tmp_path / "csv"))
        refresh.rebuild(
            warehouse, audit=build_fact_quality_gate(warehouse, allowed_percent=10)
        )

    run_pipeline("Alpha")
    with pytest.raises(QualityError, match="orphan_product failed"):
        run_pipeline("Alpah")
    assert to_sorted_rows(
        warehouse.read(ANALYTICS, "sales_fact").select("product", "list_price")
    ) == [("Alpha", 5)]
    failed_df = warehouse.read(QUALITY, GATE_RESULTS_TABLE).filter("NOT passed")
    assert to_sorted_rows(failed_df) == [("orphan_product", 1, 1, False, False)]


def test_export_without_files_is_treated_as_empty(warehouse, tmp_path):
    write_export(
        tmp_path / "csv",
        "opportunities",
        "a.csv",
        ["header", "1,Ann,,,Won,2025-01-01,2025-01-11,70"],
    )
    refresh.refresh(warehouse, str(tmp_path / "csv"))
    (rep,) = warehouse.read(ANALYTICS, "rep_performance_agg").collect()
    assert (rep.sales_agent, rep.manager, rep.total_revenue, rep.avg_days_to_close) == (
        "Ann",
        None,
        70,
        10.0,
    )


@pytest.mark.parametrize("stop_at", ["products", LEDGER_TABLE])
def test_files_load_exactly_once_despite_interruptions_and_redelivery(
    warehouse, tmp_path, stop_at
):
    inbox = tmp_path / "inbox"

    def write_product_file(file_id):
        write_export(
            inbox,
            "products",
            f"{file_id}.csv",
            ["header", f"P{file_id},S,1", "", "cut short"],
        )

    write_product_file(0)
    assert load_new_files(warehouse, str(inbox)) == 1
    write_product_file(1)
    write_export(inbox, "sales_teams", "1.csv", ["header", "Ann,Bo,East"])
    with stopping_before(stop_at):
        load_new_files(reopen_warehouse(warehouse), str(inbox))
    for file_id in (0, 2, 3):
        write_product_file(file_id)
    assert (
        load_new_files(reopen_warehouse(warehouse), str(inbox), files_per_load=1) == 4
    )
    assert load_new_files(reopen_warehouse(warehouse), str(inbox)) == 0

    expected = [(f"{file_id}.csv", "products", 4, 2, 1, 1) for file_id in range(4)]
    expected.append(("1.csv", "sales_teams", 2, 1, 0, 1))
    assert to_sorted_rows(audit_ledger(warehouse)) == sorted(expected)
    assert warehouse.read(QUALITY, raw.REJECTED_LINES).count() == 4


def test_ledger_records_nested_unrecognized_and_empty_files(warehouse, tmp_path):
    inbox = tmp_path / "in box"
    write_export(inbox, "products/2026", "a.csv", ["header", "P,S,1"])
    write_export(inbox, "", "notes.txt", ["header", "a note"])
    (inbox / "products" / "mark.csv").write_bytes(codecs.BOM_UTF8)
    assert [load_new_files(warehouse, str(inbox)) for _ in range(2)] == [3, 0]
    assert to_sorted_rows(audit_ledger(warehouse)) == [
        ("2026/a.csv", "products", 2, 1, 0, 1),
        ("mark.csv", "products", 0, 0, 0, 0),
        ("notes.txt", "", 2, 1, 1, 0),
    ]


def test_incremental_load_rejects_tables_populated_by_full_load(warehouse, exports):
    raw.ingest_csv(warehouse, exports)
    with pytest.raises(ValueError, match="ledger"):
        load_new_files(warehouse, exports)


def test_multipart_file_is_loaded_as_one_logical_file(warehouse, tmp_path):
    folder = "source_table=products/file_name=_big%2F1.csv"
    write_export(
        tmp_path / "inbox",
        f"{folder}/first_line=1",
        "a",
        ["header", *["P,S,1"] * 99_999],
    )
    write_export(
        tmp_path / "inbox",
        f"{folder}/first_line=100001",
        "b",
        [*["P,S,1"] * 4, "cut short"],
    )
    assert [load_new_files(warehouse, str(tmp_path / "inbox")) for _ in range(2)] == [
        1,
        0,
    ]
    assert to_sorted_rows(warehouse.read(RAW, LEDGER_TABLE)) == [
        ("products", "_big/1.csv", 100_005, 1, 1, 100_003)
    ]
    rejected = [("products", "_big/1.csv", "cut short", "wrong_field_count")]
    assert to_sorted_rows(warehouse.read(QUALITY, raw.REJECTED_LINES)) == rejected


@pytest.mark.parametrize("load", [raw.ingest_csv, load_new_files])
def test_hidden_files_are_reported_as_unread(warehouse, tmp_path, load):
    for path in (
        "products/a.csv",
        "products/_late.csv",
        "products/2026/.b.csv",
        "_SUCCESS",
    ):
        folder, _, name = path.rpartition("/")
        write_export(tmp_path / "inbox", folder, name, ["header", "P,S,1"])
    load(warehouse, str(tmp_path / "inbox"))
    assert to_sorted_rows(warehouse.read(QUALITY, raw.UNREAD_FILES)) == [
        ("products/2026/.b.csv",),
        ("products/_late.csv",),
    ]


def test_rebuild_table_updates_only_its_target_and_stale_tables_are_reported(
    warehouse, exports
):
    def get_versions():
        return {
            spec.name: warehouse.table(spec.layer, spec.name).current().number
            for spec in refresh.DERIVED_TABLES
        }

    raw.ingest_csv(warehouse, exports)
    refresh.rebuild(warehouse)
    warehouse.replace_all(RAW, {"products": warehouse.read(RAW, "products").limit(0)})
    versions_before = get_versions()
    aggregates = ["quarterly_metrics_agg", "rep_performance_agg"]
    assert (
        not refresh.rebuild_table(warehouse, "sales_fact")
        .filter("list_price > 0")
        .isEmpty()
    )
    assert get_versions() == versions_before | {"sales_fact": 2}
    assert refresh.find_stale_tables(warehouse) == [
        "stg_products",
        "sales_fact",
        *aggregates,
    ]
    refresh.rebuild_table(warehouse, "stg_products")
    assert (
        refresh.rebuild_table(warehouse, "sales_fact")
        .filter("list_price > 0")
        .isEmpty()
    )
    assert refresh.find_stale_tables(warehouse) == aggregates
