"""Predict win probability, deal value and days to close for open deals.

Each job trains on deals closed before the cutoff. It scores later deals as the `test` split and
open deals as the `open` split, and stores the model, the scores and the test metrics.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from winledger.functions.arithmetic import ratio
from winledger.functions.labels import is_open
from winledger.models.deal_model import INPUT_COLUMNS, DealModel, sigmoid
from winledger.operators.frames import alias_columns
from winledger.operators.ordering import apply_sliced_window
from winledger.storage.scratch import ScratchTable
from winledger.storage.warehouse import MODELS, Warehouse

# A longer sales cycle indicates a placeholder close date.
MAX_CYCLE_DAYS = 730

# Keeps predicted values finite even if a company's employee count is mistyped.
_MAX_LOG_RATIO = 40.0


def predict_win_probabilities(
    warehouse: Warehouse, fact: DataFrame, cutoff: date
) -> DataFrame:
    """Predict the probability that each deal is won.

    The engage date is deliberately excluded. Won deals nearly always have one, so a null would look
    like a strong predictor of loss, although for an open prospect it only means "not engaged yet".
    """
    with _assign_splits(fact, cutoff, labelled=~is_open(), actual="is_won") as deals:
        model = DealModel.train(
            warehouse,
            "win_probability",
            _get_training_data(deals.rows, F.col("actual")),
            is_binary=True,
        )
        output_cols = alias_columns(
            actual_won=F.col("actual"), win_probability=sigmoid(F.col("score"))
        )
        scores = warehouse.store(
            MODELS,
            "win_probability_scores",
            _score_non_training_deals(model, deals.rows, *output_cols),
        )
    warehouse.store(
        MODELS,
        "win_probability_quality",
        compute_classification_metrics(scores.filter("split = 'test'")),
    )
    return scores


def predict_deal_values(
    warehouse: Warehouse, fact: DataFrame, cutoff: date
) -> DataFrame:
    """Predict each deal's value if won, modelled as a multiple of its list price."""
    base_price = F.expr("if(list_price > 0, list_price, 1000)")
    with _assign_splits(
        fact,
        cutoff,
        labelled=F.expr("is_won AND close_value > 0"),
        actual="close_value",
    ) as deals:
        model = DealModel.train(
            warehouse,
            "deal_value",
            _get_training_data(deals.rows, F.ln(F.col("actual") / base_price)),
        )
        predicted = base_price * F.exp(F.least("score", F.lit(_MAX_LOG_RATIO)))
        output_cols = alias_columns(
            actual_value=F.col("actual"), predicted_value=predicted
        )
        scores = warehouse.store(
            MODELS,
            "deal_value_scores",
            _score_non_training_deals(model, deals.rows, "list_price", *output_cols),
        )
    priced_test_df = scores.filter("split = 'test' AND list_price IS NOT NULL")
    errors = compute_mean_absolute_errors(
        priced_test_df,
        "actual_value",
        model=F.col("predicted_value"),
        list_price=F.col("list_price"),
    )
    warehouse.store(MODELS, "deal_value_quality", errors)
    return scores


def days_to_close(warehouse: Warehouse, fact: DataFrame, cutoff: date) -> DataFrame:
    """Predict the number of days from engagement to a win for engaged deals."""
    labelled = F.col("is_won") & F.col("days_to_close").between(0, MAX_CYCLE_DAYS)
    with _assign_splits(
        fact.filter("engage_date IS NOT NULL"), cutoff, labelled, actual="days_to_close"
    ) as deals:
        training_df = _get_training_data(deals.rows, F.log1p("actual"))
        model = DealModel.train(warehouse, "days_to_close", training_df)
        predicted = F.expr(f"greatest(0D, least(expm1(score), {MAX_CYCLE_DAYS}D))")
        output_cols = alias_columns(
            actual_days=F.col("actual"), predicted_days=predicted
        )
        scores = warehouse.store(
            MODELS,
            "days_to_close_scores",
            _score_non_training_deals(model, deals.rows, *output_cols),
        )
        prediction_cols = {
            "model": F.col("predicted_days"),
            "median": training_df.agg(F.median("actual")).scalar(),
        }
        errors = compute_mean_absolute_errors(
            scores.filter("split = 'test'"), "actual_days", **prediction_cols
        )
        warehouse.store(MODELS, "days_to_close_quality", errors)
    return scores


def compute_mean_absolute_errors(
    tested: DataFrame, actual: str, **prediction_cols: Column
) -> DataFrame:
    """Return one row with the test row count and the mean absolute error of each prediction column."""
    errors = tested.select(
        *[
            F.abs(prediction - F.col(actual)).alias(f"{name}_error")
            for name, prediction in prediction_cols.items()
        ]
    )
    return errors.agg(
        F.count("*").alias("tested"),
        *[F.avg(name).alias(name) for name in errors.columns],
    )


def compute_classification_metrics(tested: DataFrame) -> DataFrame:
    """Return one row with the test row count, ROC AUC, mean predicted probability and actual win rate."""
    counts_by_score = tested.groupBy("win_probability").agg(
        *alias_columns(
            won=F.count_if("actual_won"),
            lost=F.count_if(~F.col("actual_won")),
            expected=F.sum("win_probability"),
        )
    )
    ranked = apply_sliced_window(
        counts_by_score, [], ["win_probability"], running={"lost_so_far": F.col("lost")}
    )
    wins, losses = F.sum("won"), F.sum("lost")
    return ranked.withColumn("outranked", F.col("lost_so_far") - F.col("lost") / 2).agg(
        *alias_columns(
            tested=wins + losses,
            area_under_roc=ratio(
                ratio(F.sum(F.col("won") * F.col("outranked")), wins), losses
            ),
            mean_probability=ratio(F.sum("expected"), wins + losses),
            share_won=ratio(wins, wins + losses),
        )
    )


def _assign_splits(
    fact: DataFrame, cutoff: date, labelled: Column, actual: str
) -> ScratchTable:
    """Assign a `split` to the deals to train on or score, and materialize them so the fact joins run only once."""
    is_before_cutoff = F.col("close_date") < cutoff
    split = (
        F.when(is_open(), "open")
        .when(labelled & is_before_cutoff, "train")
        .when(labelled & ~is_before_cutoff, "test")
    )
    deals = fact.select(
        "opportunity_id",
        *INPUT_COLUMNS,
        *alias_columns(split=split, actual=F.when(~is_open(), F.col(actual))),
    )
    return ScratchTable(deals.filter("split IS NOT NULL"))


def _get_training_data(deals: DataFrame, label: Column) -> DataFrame:
    return deals.filter("split = 'train'").withColumn("label", label.cast("double"))


def _score_non_training_deals(
    model: DealModel, deals: DataFrame, *output_cols: Column | str
) -> DataFrame:
    return model.score(deals.filter("split != 'train'")).select(
        "opportunity_id", "split", *output_cols
    )
