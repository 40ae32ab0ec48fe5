"""End-to-end tests for the CLI."""

import pyarrow.parquet as pq
import pytest

from tests.awkward_data import generate_edge_case_tables
from tests.support import data_dir, write_export, write_source
from winledger.cli import main
from winledger.storage.warehouse import ANALYTICS, RAW


def test_list_describes_every_query(capsys):
    main(["list"])
    assert "The rep scorecard" in capsys.readouterr().out


def test_query_accepts_parameters_and_writes_output(spark, tmp_path):
    output_path = str(tmp_path / "top")
    main(
        [
            "query",
            "top_open_value_reps",
            "--data",
            data_dir("sf0.001"),
            "--set",
            "k=3",
            "--output",
            output_path,
        ],
        spark,
    )
    assert pq.read_table(output_path).num_rows == 3


def test_unknown_parameter_error_lists_valid_parameters(spark):
    with pytest.raises(SystemExit, match="it has: as_of"):
        main(
            [
                "query",
                "rep_quota_risk",
                "--data",
                data_dir("sf0.001"),
                "--set",
                "day=2026-01-01",
            ],
            spark,
        )


def test_load_rebuild_merge_and_stream_share_a_warehouse(spark, warehouse, tmp_path):
    source_dir = tmp_path / "inbox"
    warehouse_args = ["--warehouse", warehouse.root, "--prefix", warehouse.prefix]
    write_export(
        source_dir,
        "opportunities",
        "a.csv",
        ["header", "1,Ann,Alpha,,Engaging,2025-01-01,,"],
    )
    write_export(
        source_dir,
        "products",
        "a.csv",
        ["header", "Alpha,A,500", "product,series,sales_price"],
    )
    main(["load", "--source", str(source_dir), *warehouse_args], spark)
    main(["delete-headers", *warehouse_args], spark)
    assert warehouse.read(RAW, "products").count() == 1
    main(["rebuild", *warehouse_args], spark)
    assert warehouse.read(ANALYTICS, "rep_performance_agg").first().open_value == 500

    feed = "opportunity_changes"
    write_source(
        tmp_path / "feeds" / feed / "0.parquet", feed, generate_edge_case_tables()[feed]
    )
    main(
        ["stream", "rep-totals", "--source", str(tmp_path / "feeds"), *warehouse_args],
        spark,
    )
    assert (
        spark.table(warehouse.catalog_name(ANALYTICS, "stream_rep_totals"))
        .filter("open_value >= 500")
        .count()
        > 0
    )

    for _ in range(2):
        main(
            ["merge", "--changes", str(tmp_path / "feeds" / feed), *warehouse_args],
            spark,
        )
    version_after_one_merge = 2
    assert (
        warehouse.table(ANALYTICS, "quarterly_metrics_agg").current().number
        == version_after_one_merge
    )
    assert warehouse.read(ANALYTICS, "quarterly_metrics_agg").count() > 0

    main(
        [
            "query",
            "rep_performance_agg",
            "--data",
            warehouse.root,
            "--output",
            str(tmp_path / "reps"),
        ],
        spark,
    )
    assert (
        pq.read_table(tmp_path / "reps").num_rows
        == warehouse.read(ANALYTICS, "rep_performance_agg").count()
        > 1
    )
    main(["rebuild-table", "sales_fact", *warehouse_args], spark)
    assert warehouse.read(ANALYTICS, "sales_fact").count() == 1
