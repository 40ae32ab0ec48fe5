"""The model behind all per-deal predictions: a regression on deal attributes, plus per-entity effects.

Attributes such as series, sector and company size are hashed into a fixed-size vector for an MLlib regression.
The cardinality of managers, reps and accounts grows with the data, so their effects are stored as tables:
each effect is the entity's mean regression residual, shrunk towards zero where there are few deals.

A model uses only `INPUT_COLUMNS`, so a deal's stage, dates and value cannot leak into its prediction.
"""

import uuid
from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from winledger.functions.arithmetic import totals
from winledger.functions.text import match_key
from winledger.operators.frames import (
    create_literal_df,
    alias_columns,
    run_concurrently,
    union_all,
)
from winledger.operators.joins import lookup_join
from winledger.storage.scratch import ScratchTable
from winledger.storage.warehouse import MODELS, Warehouse

_ENTITIES = ["manager", "sales_agent", "account"]
INPUT_COLUMNS = [
    *_ENTITIES,
    "regional_office",
    "product",
    "series",
    "list_price",
    "sector",
    "employees",
]

# Regression features. Numeric features are centred on a typical value, so nulls can be imputed as 0.
_SIZE_BAND_SQL = "round(2 * ln(employees / 400)) / 2"
_FEATURE_EXPRESSIONS = {
    **{
        f"{name}_term": f"lower({name})"
        for name in ("regional_office", "product", "series", "sector")
    },
    "log_price": "nvl(ln(list_price / 1000), 0)",
    "log_size": f"nvl({_SIZE_BAND_SQL}, 0)",
    "log_size_squared": f"nvl(pow({_SIZE_BAND_SQL}, 2) - 4, 0)",
    "is_unpriced": "(list_price > 0) IS NOT TRUE",
}
_NUM_HASHED_FEATURES = 2**13

# Relative convergence tolerance on the loss. A fit that reaches the iteration limit raises an error.
TOLERANCE = 1e-6
MAX_ITERATIONS = 5_000

# Shrinkage strength for coefficients and entity effects, as a pseudo-count of average deals.
_PRIOR_DEALS = {"regression": 20, "manager": 60, "sales_agent": 25, "account": 25}

# Variance of a binary outcome at p = 0.5, used to scale weights in log-odds space.
_MAX_BERNOULLI_VARIANCE = 0.25

RegressionModel = LogisticRegressionModel | LinearRegressionModel


@dataclass(frozen=True)
class DealModel:
    """A fitted model. Its `score` is on the scale of the label, or in log-odds for a binary label."""

    regression: RegressionModel
    effects: dict[str, DataFrame]

    @classmethod
    def train(
        cls,
        warehouse: Warehouse,
        name: str,
        training_df: DataFrame,
        is_binary: bool = False,
    ) -> "DealModel":
        """Fit a model on `INPUT_COLUMNS` and `label`, and publish it to the warehouse as `name`."""
        spark = warehouse.spark
        folder = f"fits/{uuid.uuid4().hex}"
        path = f"{warehouse.path(MODELS, name)}/{folder}"
        examples = training_df.select(*INPUT_COLUMNS, "label")
        regression = _fit_regression(examples, is_binary)
        with ScratchTable(_compute_residuals(regression, examples)) as residuals:
            writes = [
                partial(df.write.parquet, f"{path}/{entity}")
                for entity, df in _fit_entity_effects(residuals.rows)
            ]
            run_concurrently([partial(regression.save, f"{path}/regression"), *writes])
        metadata = [folder, is_binary, regression.summary.totalIterations]
        warehouse.store(
            MODELS,
            name,
            create_literal_df(
                spark, [metadata], "folder string, is_binary boolean, iterations int"
            ),
        )
        return cls(regression, _read_effects(warehouse, path))

    @classmethod
    def load(cls, warehouse: Warehouse, name: str) -> "DealModel":
        """Load the latest model published as `name`."""
        metadata = warehouse.read(MODELS, name).first()
        path = f"{warehouse.path(MODELS, name)}/{metadata.folder}"
        model_class = (
            LogisticRegressionModel if metadata.is_binary else LinearRegressionModel
        )
        return cls(
            model_class.load(f"{path}/regression"), _read_effects(warehouse, path)
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add a non-null `score` to a DataFrame with `INPUT_COLUMNS`. Unseen entities get an effect of zero."""
        scored = _add_regression_score(self.regression, df)
        for entity, effects in self.effects.items():
            scored = lookup_join(
                scored.withColumn(f"{entity}_key", match_key(entity)),
                effects,
                [f"{entity}_key"],
            )
        score_sql = " + ".join(
            ["score", *[f"nvl({entity}_effect, 0)" for entity in self.effects]]
        )
        return scored.selectExpr(*df.columns, f"{score_sql} AS score")


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def _fit_regression(examples: DataFrame, is_binary: bool) -> RegressionModel:
    """Fit the regression, aggregating deals with identical features into weighted rows to limit solver cost."""
    if examples.isEmpty():
        neutral_examples = create_literal_df(
            examples.sparkSession, [[0.0], [float(is_binary)]], "label double"
        )
        examples = union_all([examples, neutral_examples])
    grouped = _add_feature_columns(examples).groupBy(
        *_FEATURE_EXPRESSIONS, *(["label"] if is_binary else [])
    )
    make_estimator = (
        LogisticRegression if is_binary else partial(LinearRegression, solver="l-bfgs")
    )
    params = {"labelCol": "mean_label", "weightCol": "deals", "standardization": False}
    weighted_df = grouped.agg(
        *alias_columns(mean_label=F.avg("label"), deals=F.count("*"))
    )
    with ScratchTable(weighted_df, deals=F.sum("deals")) as training:
        penalty = (
            _PRIOR_DEALS["regression"]
            * (_MAX_BERNOULLI_VARIANCE if is_binary else 1)
            / training.measures["deals"]
        )
        estimator = make_estimator(
            regParam=penalty, tol=TOLERANCE, maxIter=MAX_ITERATIONS, **params
        )
        regression = estimator.fit(_hash_features(training.rows))
    if regression.summary.totalIterations >= MAX_ITERATIONS:
        raise ArithmeticError(
            f"the regression did not settle within {MAX_ITERATIONS} iterations"
        )
    return regression


def _add_feature_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *[f"{sql} AS {name}" for name, sql in _FEATURE_EXPRESSIONS.items()]
    )


def _hash_features(df: DataFrame) -> DataFrame:
    return FeatureHasher(
        inputCols=list(_FEATURE_EXPRESSIONS),
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    ).transform(df)


def _add_regression_score(regression: RegressionModel, df: DataFrame) -> DataFrame:
    is_binary = isinstance(regression, LogisticRegressionModel)
    score = vector_to_array("rawPrediction")[1] if is_binary else F.col("prediction")
    return regression.transform(_hash_features(_add_feature_columns(df))).select(
        *df.columns, score.alias("score")
    )


def _compute_residuals(regression: RegressionModel, examples: DataFrame) -> DataFrame:
    """Return each deal's residual and weight (in average deals), scaled so their ratio is a score adjustment."""
    label, score = F.col("label"), F.col("score")
    if isinstance(regression, LogisticRegressionModel):
        prob = sigmoid(score)
        error = (label - prob) / _MAX_BERNOULLI_VARIANCE
        weight = prob * (1 - prob) / _MAX_BERNOULLI_VARIANCE
    else:
        error, weight = label - score, F.lit(1.0)
    keys = [match_key(entity).alias(f"{entity}_key") for entity in _ENTITIES]
    return _add_regression_score(regression, examples).select(
        *keys, *alias_columns(error=error, weight=weight)
    )


def _fit_entity_effects(residuals: DataFrame) -> list[tuple[str, DataFrame]]:
    """Fit per-entity effects. Rep effects are net of the manager effect, so new reps start at the team baseline."""

    def fit_shrunken_effects(df: DataFrame, entity: str) -> DataFrame:
        effect = F.expr(
            f"sum(error) / (sum(weight) + {_PRIOR_DEALS[entity]}) AS {entity}_effect"
        )
        return df.groupBy(f"{entity}_key").agg(effect)

    rep_residuals = residuals.groupBy("manager_key", "sales_agent_key").agg(
        *totals("error", "weight")
    )
    manager_effects = fit_shrunken_effects(rep_residuals, "manager")
    within_team = lookup_join(
        rep_residuals, manager_effects, ["manager_key"]
    ).withColumn("error", F.expr("error - weight * nvl(manager_effect, 0)"))
    return list(
        zip(
            _ENTITIES,
            [
                manager_effects,
                fit_shrunken_effects(within_team, "sales_agent"),
                fit_shrunken_effects(residuals, "account"),
            ],
        )
    )


def _read_effects(warehouse: Warehouse, path: str) -> dict[str, DataFrame]:
    return {
        entity: warehouse.spark.read.schema(
            f"{entity}_key string, {entity}_effect double"
        ).parquet(f"{path}/{entity}")
        for entity in _ENTITIES
    }
