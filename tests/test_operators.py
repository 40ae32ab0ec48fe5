"""Compare the generic operators with brute-force implementations on small random inputs."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import to_sorted_rows
from winledger.operators.frames import create_literal_df
from winledger.operators.graphs import (
    connected_components,
    find_roots,
    compute_subtree_sums,
)
from winledger.operators.joins import lookup_join
from winledger.operators.ordering import SLICE_ROWS_SETTING, OrderedGroups
from winledger.operators.percentiles import compute_exact_percentiles
from winledger.operators.ridge import fit_ridge_effects
from winledger.operators.selection import get_latest_per_key, get_min_per_key
from winledger.operators.similarity import (
    generate_candidate_pairs,
    find_nearest_within_two_edits,
    find_one_edit_edges,
)


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for row, left_char in enumerate(left, start=1):
        prev_costs, costs = costs, [row]
        for column, right_char in enumerate(right):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[column + 1] + 1,
                    prev_costs[column] + (left_char != right_char),
                )
            )
    return costs[-1]


def reference_connected_components(edges) -> dict:
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components |= dict.fromkeys(merged, merged)
    return {
        node: min(component)
        for node, component in components.items()
        if node != min(component)
    }


def test_lookup_join_matches_null_keys_only_when_enabled(spark):
    df = create_literal_df(spark, [["a"], [""], [None], ["z"]], "key string")
    lookup_df = create_literal_df(
        spark, [("a", 1), ("", 2), (None, 3)], "key string, value int"
    )
    assert dict(lookup_join(df, lookup_df, ["key"]).collect()) == {
        "a": 1,
        "": 2,
        None: None,
        "z": None,
    }
    assert dict(
        lookup_join(df, lookup_df, ["key"], "inner", nulls_match=True).collect()
    ) == {"a": 1, "": 2, None: 3}


def test_selects_min_and_latest_row_per_key(spark):
    rows = [
        (1, None, 0),
        (1, "é", 1),
        (1, "z", None),
        (1, "z", 10),
        (1, "z", 9),
        (2, "𝒳", 1),
        (2, "\uffee", None),
    ]
    df = create_literal_df(spark, rows, "key int, text string, number int")
    assert to_sorted_rows(get_min_per_key(df, ["key"])) == [
        (1, "z", 9),
        (2, "\uffee", None),
    ]
    assert to_sorted_rows(get_latest_per_key(df, ["key"], ["number"])) == [
        (1, "z", 10),
        (2, "𝒳", 1),
    ]


@pytest.mark.parametrize("slice_rows", [1, 300, 10_000])
def test_window_results_are_independent_of_slice_size(spark, configure, slice_rows):
    rng = random.Random(1)
    keys = ["hot"] * 40 + [None] * 20 + [f"cold {i}" for i in range(40)]
    rows = [
        (
            rng.choice(keys),
            position,
            rng.randint(-9, 9),
            rng.choice([None] * 99 + [position]),
        )
        for position in range(3_000)
    ]
    df = create_literal_df(
        spark,
        rng.sample(rows, len(rows)),
        "key string, place int, amount int, mark int",
    )
    configure(SLICE_ROWS_SETTING, slice_rows)

    groups = OrderedGroups.measure(df, ["key"], ["place"])
    windowed_df = groups.window(
        df,
        previous={"last_mark": F.col("mark")},
        following={"next_place": F.col("place")},
        running={"so_far": F.col("amount")},
        totals={"in_all": F.col("amount")},
    )

    expected = set()
    for key in set(keys):
        group_rows, last_mark, running_total = (
            [row for row in rows if row[0] == key],
            None,
            0,
        )
        for row, next_row in zip(group_rows, [*group_rows[1:], [None, None]]):
            running_total += row[2]
            expected.add(
                (
                    *row,
                    last_mark,
                    next_row[1],
                    running_total,
                    sum(member[2] for member in group_rows),
                )
            )
            last_mark = last_mark if row[3] is None else row[3]
    assert groups.is_sliced == (slice_rows < len(rows))
    assert set(to_sorted_rows(windowed_df)) == expected


@pytest.mark.parametrize("slice_rows", [50, 10_000])
def test_exact_percentiles(spark, configure, slice_rows):
    rng = random.Random(2)
    groups = {
        "hot": [rng.randint(-900, 900) for _ in range(2_001)],
        None: [5, 5, 5, 8],
        "one": [7],
        "none": [],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    configure(SLICE_ROWS_SETTING, slice_rows)
    percentiles = {"least": 0, "median": 50, "p90": 90, "most": 100}
    result_df = compute_exact_percentiles(
        create_literal_df(spark, rows, "key string, value bigint"),
        ["key"],
        "value",
        percentiles,
    )
    assert {key: stats for key, *stats in result_df.collect()} == {
        key: (
            pytest.approx(np.percentile(values, list(percentiles.values())))
            if values
            else [None] * 4
        )
        for key, values in groups.items()
    }


@pytest.mark.parametrize("small_side", [1, 16])
def test_nearest_names_match_brute_force(spark, small_side):
    rng = random.Random(3)

    def random_word(length):
        return "".join(rng.choices("abé𝒳", k=length))

    def add_typos(name):
        for _ in range(rng.randint(1, 3)):
            position = rng.randint(0, len(name))
            name = (
                name[:position]
                + random_word(rng.randint(0, 1))
                + name[position + rng.randint(0, 1) :]
            )
        return name

    names = {random_word(rng.randint(1, 12)) for _ in range(60)} | {
        f"customer number {random_word(4)} ltd" for _ in range(50)
    }
    references = [("own", name) for name in sorted(names)] + [
        ("own", random_word(200)),
        ("other", "ab"),
    ]
    probes = {(scope, add_typos(name)) for scope, name in references * 2} - set(
        references
    )

    result_df = find_nearest_within_two_edits(
        *[
            create_literal_df(spark, sorted(side), "scope string, name string")
            for side in (probes, references)
        ],
        small_side,
    )

    expected = set()
    for scope, probe in probes:
        distance, name = min(
            (edit_distance(probe, name), name)
            for ref_scope, name in references
            if ref_scope == scope
        )
        if distance <= 2:
            expected.add((scope, probe, name, distance))
    assert set(to_sorted_rows(result_df)) == expected


def generate_short_names(spark, count, alphabet):
    """Generate probe and reference names of two or three CJK characters, as both sets and DataFrames."""
    rng = random.Random(count)
    characters = [chr(0x4E00 + i) for i in range(alphabet)]
    name_sets = [
        {"".join(rng.choices(characters, k=rng.randint(2, 3))) for _ in range(count)}
        for _ in range(2)
    ]
    return name_sets, [
        create_literal_df(
            spark, [("own", name) for name in names], "scope string, name string"
        )
        for names in name_sets
    ]


def test_finds_nearest_match_for_very_short_names(spark):
    (probes, references), dfs = generate_short_names(spark, 150, alphabet=60)
    nearest = {
        probe: min((edit_distance(probe, name), name) for name in references)
        for probe in probes
    }
    expected = {
        ("own", probe, name, distance)
        for probe, (distance, name) in nearest.items()
        if distance <= 2
    }
    assert set(to_sorted_rows(find_nearest_within_two_edits(*dfs))) == expected


def test_candidates_for_very_short_names_grow_linearly(spark):
    assert all(
        generate_candidate_pairs(*generate_short_names(spark, count, 3_000)[1]).count()
        < 80 * count
        for count in (2_000, 8_000)
    )


def test_one_edit_edges_are_sparse_and_preserve_connected_components(spark):
    rng = random.Random(4)
    names = {"".join(rng.choices("abcé𝒳", k=rng.randint(1, 7))) for _ in range(250)}
    names |= {f"branch {chr(0x4E00 + i)}" for i in range(200)}
    pairs = [pair for pair in combinations(names, 2) if edit_distance(*pair) == 1]
    edges = to_sorted_rows(
        find_one_edit_edges(
            create_literal_df(spark, [[name] for name in names], "name string")
        )
    )
    assert reference_connected_components(edges) == reference_connected_components(
        pairs
    )
    assert len(edges) < 2 * len(names) < len(pairs)


def test_detects_single_edit_at_any_position_in_long_names(spark):
    rng, pairs = random.Random(8), []
    for length, position in [
        (255, 255),
        (256, 0),
        (256, 255),
        (256, 256),
        (257, 256),
        (600, 511),
        (600, 512),
    ]:
        for inserted, num_deleted in [("é", 0), ("é", 1), ("", 1)]:
            name = "".join(rng.choices("abc", k=length))
            pairs.append(
                (name, name[:position] + inserted + name[position + num_deleted :])
            )
    names = {name for pair in pairs for name in pair} | {
        f"é{name[1:-1]}é" for name, _ in pairs[-6:]
    }
    edges = to_sorted_rows(
        find_one_edit_edges(
            create_literal_df(spark, [[name] for name in names], "name string")
        )
    )
    assert reference_connected_components(edges) == reference_connected_components(
        pairs
    )


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(5)
    chain = rng.sample(range(500), 500)
    edges = [*zip(chain, chain[1:]), *[(1_500, leaf) for leaf in range(1_000, 1_600)]]
    edges += [
        (rng.randrange(2_000, 2_300), rng.randrange(2_000, 2_300)) for _ in range(170)
    ]
    result_df = connected_components(
        create_literal_df(spark, edges, "node int, neighbour int")
    )
    assert to_sorted_rows(result_df) == sorted(
        reference_connected_components(edges).items()
    )


@pytest.mark.parametrize("depth", [1, 16, 70])
def test_roots_and_subtree_sums_with_chains_hubs_and_cycles(spark, depth):
    parents = {0: None, 500: None, **{node: node - 1 for node in range(1, depth + 1)}}
    parents |= {node: depth // 2 for node in range(100, 200)}
    parents |= {
        300: 300,
        301: 302,
        302: 303,
        303: 301,
        **{node: node - 1 for node in range(304, 400)},
    }
    # Values of cycle nodes and their descendants are large enough to overflow a bigint if summed repeatedly.
    values = {node: node if node < 300 else node * 10**15 for node in parents}
    rows = [(node, parent, values[node]) for node, parent in parents.items()]
    nodes_df = create_literal_df(spark, rows, "node int, parent int, value bigint")

    paths = {}
    for node in parents:
        path = [node]
        while parents[path[-1]] is not None and len(path) <= len(parents):
            path.append(parents[path[-1]])
        if parents[path[-1]] is None:
            paths[node] = path
    assert to_sorted_rows(find_roots(nodes_df)) == sorted(
        (node, path[-1], len(path) - 1) for node, path in paths.items()
    )
    assert to_sorted_rows(compute_subtree_sums(nodes_df, ["value"])) == sorted(
        (
            ancestor,
            sum(values[node] for node, path in paths.items() if ancestor in path),
        )
        for ancestor in paths
    )


@pytest.mark.parametrize("is_large", [False, True])
def test_ridge_effects_solve_the_normal_equations(
    spark, configure, monkeypatch, is_large
):
    if is_large:
        configure("spark.sql.autoBroadcastJoinThreshold", -1)
        monkeypatch.setattr("winledger.operators.ridge._SLICE_ROWS", 20)
    rng = random.Random(6)
    rows = [
        tuple(map(rng.choice, ["aaabcd", "aaaaaxyz", "pq", [0, 1]])) for _ in range(200)
    ]
    factors = ["rep", "account", "product"]
    df = create_literal_df(
        spark, rows, "rep string, account string, product string, won int"
    )

    result_df = fit_ridge_effects(df, factors, "won", penalty=10)

    levels = sorted({level for row in rows for level in zip(factors, row)})
    design = np.array(
        [[level in zip(factors, row) for level in levels] for row in rows], float
    )
    labels = np.array([row[-1] for row in rows])
    effects = np.linalg.solve(
        design.T @ design + 10 * np.eye(len(levels)),
        design.T @ (labels - labels.mean()),
    )
    solution = {(row.factor, row.level): row.effect for row in result_df.collect()}
    assert solution == pytest.approx(dict(zip(levels, effects)), abs=1e-9)
