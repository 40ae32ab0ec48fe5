"""Ridge regression on crossed categorical factors with any number of levels.

The normal equations are solved by preconditioned conjugate gradients, using the Chronopoulos and Gear (1989)
variant, which needs one pass per iteration. Coefficients are stored as rows and never collected to the driver.
The data is partitioned once by its highest-cardinality factor, so iterations shuffle coefficients, not data.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winledger.operators.frames import get_shuffle_partitions
from winledger.operators.joins import lookup_join
from winledger.storage.scratch import ScratchTable, cached

_MAX_ITERATIONS = 2_000
# Target rows per slice when salting the levels of the highest-cardinality factor.
_SLICE_ROWS = 100_000


def fit_ridge_effects(
    df: DataFrame,
    factors: Sequence[str],
    outcome: str,
    penalty: float,
    tolerance: float = 1e-10,
) -> DataFrame:
    """Return the fitted `effect` of each `level` of each `factor`, with its `row_count` and `outcome_sum`.

    The effects minimize the squared error of the mean-centred `outcome`, plus an L2 term weighted by
    `penalty`. The solver stops when no single-coordinate update would exceed `tolerance`. List the
    highest-cardinality factor first.
    """
    if penalty <= 0:
        raise ValueError(
            "without a positive penalty the effects of crossed factors are not unique"
        )
    cell_totals = df.groupBy(*factors).agg(
        F.count("*").alias("row_count"), F.sum(outcome).alias("outcome_sum")
    )
    with ScratchTable(cell_totals) as cell_table:
        mean = F.expr("nvl(sum(outcome_sum) / sum(row_count), 0)")
        levels = ScratchTable(_index_levels(cell_table.rows, factors), mean=mean)
        initial_df = levels.rows.select(
            "id",
            "slices",
            (F.col("row_count") + float(penalty)).alias("diagonal"),
            (F.col("outcome_sum") - F.col("row_count") * levels.measures["mean"]).alias(
                "residual"
            ),
        )
        with cached(
            _encode_and_partition_cells(cell_table.rows, levels.rows, factors)
        ) as cells:
            solution = _solve(
                initial_df,
                partial(
                    _add_matrix_vector_product,
                    cells=cells,
                    factors=factors,
                    penalty=penalty,
                ),
                tolerance,
            )
    return levels.rows.join(solution.select("id", "effect"), "id").drop("id", "slices")


def _index_levels(cells: DataFrame, factors: Sequence[str]) -> DataFrame:
    """Assign each level an `id` such that `id % len(factors)` is the index of its factor."""
    level_totals = (
        cells.unpivot(["row_count", "outcome_sum"], list(factors), "factor", "level")
        .groupBy("factor", "level")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("outcome_sum").alias("outcome_sum"),
        )
    )
    factor_index = F.array_position(F.lit(list(factors)), F.col("factor")) - 1
    level_id = F.monotonically_increasing_id() * len(factors) + factor_index
    return level_totals.withColumns(
        {"id": level_id, "slices": F.ceil(F.col("row_count") / _SLICE_ROWS)}
    )


def _encode_and_partition_cells(
    cells: DataFrame, levels: DataFrame, factors: Sequence[str]
) -> DataFrame:
    """Replace level names with ids, and partition the cells by the first factor's id and the `slice` salt."""
    for factor in factors:
        factor_levels = levels.filter(F.col("factor") == factor)
        ids = factor_levels.selectExpr(
            f"level AS {factor}", f"id AS {factor}_id", f"slices AS {factor}_slices"
        )
        cells = lookup_join(cells, ids, [factor], "inner")
    ids = [f"{factor}_id" for factor in factors]
    salted_df = cells.select(
        "row_count",
        *ids,
        F.pmod(F.xxhash64(*ids), F.col(f"{factors[0]}_slices")).alias("slice"),
    )
    return salted_df.repartition(
        get_shuffle_partitions(cells.sparkSession), ids[0], "slice"
    )


def _solve(
    initial_df: DataFrame,
    add_matvec: Callable[[DataFrame], DataFrame],
    tolerance: float,
) -> DataFrame:
    preconditioned_residual = F.expr("residual / diagonal")
    measures = {
        "energy": F.sum(preconditioned_residual * F.col("residual")),
        "curvature": F.sum(preconditioned_residual * F.col("pushed")),
        "largest_move": F.coalesce(F.max(F.abs(preconditioned_residual)), F.lit(0.0)),
    }
    vectors = initial_df.withColumns(
        dict.fromkeys(["effect", "direction", "image"], F.lit(0.0))
    )
    state = ScratchTable(add_matvec(vectors), **measures)
    previous_gamma, alpha = math.inf, 1.0
    for _ in range(_MAX_ITERATIONS):
        if state.measures["largest_move"] <= tolerance:
            return state.rows
        gamma = state.measures["energy"]
        beta = gamma / previous_gamma
        previous_gamma = gamma
        alpha = gamma / (state.measures["curvature"] - beta * gamma / alpha)
        direction = preconditioned_residual + beta * F.col("direction")
        direction_matvec = F.col("pushed") + beta * F.col("image")
        updates = {
            "effect": F.col("effect") + alpha * direction,
            "residual": F.col("residual") - alpha * direction_matvec,
            "direction": direction,
            "image": direction_matvec,
        }
        with state:
            state = ScratchTable(
                add_matvec(state.rows.withColumns(updates).drop("pushed")), **measures
            )
    raise ArithmeticError(f"the effects did not settle within {_MAX_ITERATIONS} steps")


def _add_matrix_vector_product(
    vectors: DataFrame, cells: DataFrame, factors: Sequence[str], penalty: float
) -> DataFrame:
    """Add the `pushed` column: the product of the normal equations' matrix and the preconditioned residual."""
    for factor_index, factor in enumerate(factors):
        join_keys = {f"{factor}_id": "id"} | (
            {} if factor_index else {"slice": "explode(sequence(0, slices - 1))"}
        )
        factor_residuals = vectors.filter(
            f"id % {len(factors)} = {factor_index}"
        ).selectExpr(
            *[f"{sql} AS {name}" for name, sql in join_keys.items()],
            f"residual / diagonal AS {factor}_move",
        )
        cells = cells.join(factor_residuals, list(join_keys), "left")
    cell_terms = cells.selectExpr(
        f"explode(array({', '.join(f'{factor}_id' for factor in factors)})) AS id",
        f"row_count * ({' + '.join(f'{factor}_move' for factor in factors)}) AS pushed",
    )
    l2_terms = vectors.withColumn("pushed", penalty * F.expr("residual / diagonal"))
    return (
        l2_terms.unionByName(cell_terms, allowMissingColumns=True)
        .groupBy("id")
        .sum(*l2_terms.columns[1:])
        .toDF(*l2_terms.columns)
    )
