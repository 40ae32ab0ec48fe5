"""Tests for the outputs that queries write to the warehouse in addition to their returned results."""

import json

from tests.support import assert_results_equal, to_sorted_rows, write_sources
from winledger.dataset import SalesData
from winledger.layers import queries as layers
from winledger.layers.raw import REJECTED_ROWS
from winledger.plans.extracts import MANIFEST, read_extract
from winledger.plans.queries import dashboard_extracts
from winledger.quality import quarantine
from winledger.quality import queries as quality
from winledger.storage.warehouse import ANALYTICS, QUALITY, RAW, Warehouse


def test_row_exceeding_length_limit_is_quarantined_intact(spark, tmp_path):
    valid_row = {"product": "𝒳" * 100, "series": " "}
    oversized_row = {"product": "x" * 101, "series": "A", "sales_price": "5"}
    warehouse_dir = str(tmp_path / "warehouse")
    for _ in range(2):
        layers.raw_landing(
            spark,
            write_sources(tmp_path / "data", products=[valid_row, oversized_row]),
            warehouse_dir,
        )
    warehouse = Warehouse(spark, warehouse_dir)
    assert to_sorted_rows(warehouse.read(RAW, "products")) == [("𝒳" * 100, " ", None)]
    ((table, record),) = warehouse.read(QUALITY, REJECTED_ROWS).collect()
    assert (table, json.loads(record)) == ("products", oversized_row)


def test_sales_fact_reports_duplicate_dimension_keys(spark, tmp_path):
    products = [
        {"product": name, "sales_price": price}
        for name, price in (("A", "1"), ("a", "2"), ("B", "3"))
    ]
    warehouse_dir = str(tmp_path / "warehouse")
    layers.sales_fact(
        spark, write_sources(tmp_path / "data", products=products), warehouse_dir
    )
    assert to_sorted_rows(
        Warehouse(spark, warehouse_dir).read(QUALITY, "repeated_keys")
    ) == [("products", "a", 2, 2)]


def test_union_of_passed_and_quarantined_deals_equals_staged_deals(
    spark, awkward_dir, tmp_path
):
    quality.dq_deal_quarantine(spark, awkward_dir, str(tmp_path))
    warehouse = Warehouse(spark, str(tmp_path))
    passed_df, quarantined_df = (
        warehouse.read(QUALITY, name)
        for name in (quarantine.PASSED_TABLE, quarantine.QUARANTINE_TABLE)
    )
    assert_results_equal(
        passed_df.unionByName(quarantined_df.drop("reasons")),
        SalesData(spark, awkward_dir).deals(),
    )


def test_extracts_round_trip_edge_case_strings_and_overwrite_previous_export(
    spark, tmp_path
):
    texts = ["", None, "a,b", '"', '""', "\\", 'x\\"']
    texts += ["two\nlines", "cr\r", "cr\r\nlf", "\ttab\t", "#", "\ufeff𝒳", "x" * 9_000]
    deals = [
        {"opportunity_id": f" {text}", "account": text, "sales_agent": f"R{n}"}
        for n, text in enumerate(texts)
    ]
    offices = ["East", "EAST", "", "a/b"]
    roster = [
        {"sales_agent": f"R{n}", "regional_office": office}
        for n, office in enumerate(offices)
    ]
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    for run_id, copies in enumerate((3, 2)):
        source_dir = write_sources(
            tmp_path / str(run_id), opportunities=deals * copies, sales_teams=roster
        )
        dashboard_extracts(spark, source_dir, warehouse.root)
    fact_df = warehouse.read(ANALYTICS, "sales_fact")
    extracts = (
        warehouse.read(ANALYTICS, MANIFEST)
        .filter("table_name = 'sales_fact'")
        .collect()
    )
    assert len(extracts) == 5 and sum(
        extract.row_count for extract in extracts
    ) == 2 * len(texts)
    for extract in extracts:
        expected_df = fact_df.filter(
            fact_df.regional_office.eqNullSafe(extract.regional_office)
        )
        assert_results_equal(
            read_extract(spark, extract.folder, fact_df.schema), expected_df
        )
