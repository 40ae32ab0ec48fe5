"""Customer segmentation by company size, age and purchase count."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from winledger.layers.fact import deduplicate_dimension
from winledger.operators.frames import create_literal_df, run_concurrently
from winledger.reports.customers import aggregate_wins_by_account
from winledger.storage.scratch import ScratchTable
from winledger.storage.warehouse import MODELS, Warehouse

FEATURES = {
    "log_employees": "ln(employees)",
    "year_established": "double(year_established)",
    "log_won_deals": "log1p(won_deals)",
}

# K-means can converge to a poor local optimum, so fit with several seeds and keep the best model.
_SEEDS = (0, 1, 2)


def segment_accounts(
    warehouse: Warehouse, deals: DataFrame, accounts: DataFrame, k: int = 4
) -> DataFrame:
    """Assign each account with a founding year and an employee count to one of `k` k-means segments.

    Features are standardized to mean 0 and variance 1. The scaling parameters and centroids are stored,
    so new accounts can be assigned without retraining.
    """
    valid_accounts = deduplicate_dimension("accounts", accounts).filter(
        "year_established IS NOT NULL AND employees > 0"
    )
    profiles = ScratchTable(
        valid_accounts.join(
            aggregate_wins_by_account(deals), "account_key", "left"
        ).selectExpr(
            "account_key",
            "employees",
            "year_established",
            "nvl(won_deals, 0) AS won_deals",
        ),
        accounts=F.count("*"),
        **{
            name: _mean_and_stddev(F.expr(feature))
            for name, feature in FEATURES.items()
        },
    )
    scaling_params = [(name, *profiles.measures[name]) for name in FEATURES]
    scaled_cols = [
        (F.expr(FEATURES[name]) - mean) / stddev if stddev else F.lit(0.0)
        for name, mean, stddev in scaling_params
    ]
    features_df = profiles.rows.withColumn(
        "features", array_to_vector(F.array(*scaled_cols))
    )

    if profiles.measures["accounts"] and k > 1:
        models = run_concurrently(
            partial(KMeans(k=k, seed=seed, maxIter=200, tol=1e-3).fit, features_df)
            for seed in _SEEDS
        )
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        clustered_df = best_model.transform(features_df)
        centroids = [centroid.tolist() for centroid in best_model.clusterCenters()]
    else:
        clustered_df = features_df.withColumn("prediction", F.lit(0))
        centroids = [[0.0] * len(FEATURES)]
    _store_model(warehouse, scaling_params, centroids)
    return clustered_df.selectExpr(
        *profiles.rows.columns, "bigint(prediction + 1) AS segment"
    )


def _mean_and_stddev(feature: Column) -> Column:
    """Return [mean, stddev]. The stddev of a constant feature is null, to avoid dividing by rounding error."""
    return F.array(
        F.avg(feature), F.when(F.min(feature) < F.max(feature), F.stddev_pop(feature))
    )


def _store_model(
    warehouse: Warehouse, scaling_params: list[tuple], centroids: list[list[float]]
) -> None:
    centroid_rows = [
        (segment, *centroid) for segment, centroid in enumerate(centroids, start=1)
    ]
    feature_schema = ", ".join(f"{name} double" for name in FEATURES)
    tables = {
        "segment_scaling": create_literal_df(
            warehouse.spark,
            scaling_params,
            "feature string, mean double, spread double",
        ),
        "segment_centres": create_literal_df(
            warehouse.spark, centroid_rows, f"segment bigint, {feature_schema}"
        ),
    }
    warehouse.replace_all(
        MODELS, {name: warehouse.stamped(df.coalesce(1)) for name, df in tables.items()}
    )
