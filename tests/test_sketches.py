"""Compare sketch estimates with exact counts."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.support import data_dir, to_sorted_rows
from winledger.sketches import queries

pytestmark = pytest.mark.parametrize("data", ["sample", "awkward", "empty"])


@pytest.fixture
def folder(data, awkward_dir, empty_dir):
    return {"sample": data_dir("sf0.1"), "awkward": awkward_dir, "empty": empty_dir}[
        data
    ]


def is_close(estimate, true_count):
    return abs(estimate - true_count) <= max(2, 0.05 * true_count)


def test_frequent_values_match_exact_counts_at_one_percent_threshold(spark, folder):
    changes = pq.read_table(f"{folder}/opportunity_changes.parquet")
    counts = Counter(
        (name, value)
        for name in queries.PROFILED_COLUMNS
        for value in changes[name].drop_null().to_pylist()
    )
    expected = sorted(
        (*key, count)
        for key, count in counts.items()
        if 100 * count >= changes.num_rows
    )
    assert to_sorted_rows(queries.approx_frequent_values(spark, folder)) == expected
