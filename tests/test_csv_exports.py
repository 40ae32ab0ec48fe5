"""Tests for line-by-line parsing of CSV exports. All malformed lines are synthetic."""

import csv
import io
import random

from tests.support import to_sorted_rows, write_export
from winledger.layers.raw import SortedLines
from winledger.sources import csv_exports
from winledger.storage.warehouse import Warehouse

HEADER = "product,series,sales_price"


def load(spark, source_dir, paths=None):
    with SortedLines(
        Warehouse(spark), csv_exports.read_lines(spark, str(source_dir), paths)
    ) as routed_lines:
        lines_df = routed_lines.read()
        valid_df = lines_df.filter("destination = 'products'").select(
            "file_name", *HEADER.split(",")
        )
        rejected_df = lines_df.filter("destination = 'rejected'").select(
            "line_text", "reason"
        )
        return (
            to_sorted_rows(valid_df),
            dict(rejected_df.collect()),
            lines_df.filter("destination = 'skipped'").count(),
        )


def test_preserves_field_values(spark, tmp_path):
    expected = {
        ' a ,"b, ""c""",5\r': (" a ", 'b, "c"', "5"),
        ',"",': (None, None, None),
        "x\ry,\\,\t": ("x\ry", "\\", "\t"),
        "twice,,\r\r": ("twice", None, "\r"),
        "\ufeff" + HEADER: ("\ufeffproduct", "series", "sales_price"),
        "#,𝒳" + "é" * 99 + ",": ("#", "𝒳" + "é" * 99, None),
    }
    write_export(
        tmp_path, "products", "p.csv", ["\ufeff" + HEADER, *expected, "", "  \r"]
    )
    valid_rows, rejected, skipped_count = load(spark, tmp_path)
    assert {row[1:] for row in valid_rows} == set(expected.values())
    assert (len(valid_rows), rejected, skipped_count) == (len(expected), {}, 3)


def test_rejects_malformed_lines_with_reason(spark, tmp_path):
    expected = {
        'a,b"c,1': "bad_quoting",
        'a,"b,1': "bad_quoting",
        'a, "b",1': "bad_quoting",
        'a,"b" ,1': "bad_quoting",
        "a,b": "wrong_field_count",
        "a,b,1,": "wrong_field_count",
        "\t": "wrong_field_count",
        "a,b," + "1" * 21: "value_too_long",
        'a,"' + '""x' * 50_000 + '",1': "value_too_long",
    }
    write_export(tmp_path, "products", "p.csv", [HEADER, *expected])
    write_export(tmp_path, "invoices", "i.csv", ["id", "7"])
    assert load(spark, tmp_path) == ([], expected | {"7": "unknown_source"}, 2)


def test_treats_only_first_line_as_header(spark, tmp_path):
    write_export(tmp_path, "products", "blank_first.csv", ["", HEADER])
    write_export(tmp_path, "products", "no_header.csv", ["a,b,1", "a,b,1"])
    assert load(spark, tmp_path)[0] == [
        ("blank_first.csv", *HEADER.split(",")),
        ("no_header.csv", "a", "b", "1"),
    ]


def test_round_trip_with_file_split_across_partitions(spark, tmp_path, configure):
    rng = random.Random(1)
    records = [
        ["".join(rng.choices('ab ,"é', k=rng.randint(1, 6))) for _ in range(3)]
        for _ in range(2_000)
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    write_export(
        tmp_path, "products", "p.csv", [HEADER, *buffer.getvalue().split("\n")[:-1]]
    )
    configure("spark.sql.files.maxPartitionBytes", 1_500)
    assert load(spark, tmp_path) == (
        sorted(("p.csv", *record) for record in records),
        {},
        1,
    )


def test_skips_one_header_per_file_when_task_reads_multiple_files_and_batches(
    spark, tmp_path, configure
):
    configure("spark.sql.files.openCostInBytes", 0)
    configure("spark.sql.files.minPartitionNum", 1)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    for i in range(12):
        write_export(
            tmp_path, "products", f"{i}.csv", ["not,a,record", "a,b,1", "a,b,1"]
        )
    assert [row[1:] for row in load(spark, tmp_path)[0]] == [("a", "b", "1")] * 24


def test_file_names_with_special_characters(spark, tmp_path):
    name = "week 1+2 [é] {50%}.csv"
    write_export(tmp_path, "products", name, [HEADER, "a,b,1"])
    write_export(tmp_path, "products", "other.csv", [HEADER, "c,d,2"])
    assert ("products", name, f"products/{name}") in to_sorted_rows(
        csv_exports.list_files(spark, str(tmp_path))
    )
    assert load(spark, tmp_path, paths=[f"products/{name}"])[0] == [
        (name, "a", "b", "1")
    ]
