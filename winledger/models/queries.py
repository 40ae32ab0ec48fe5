"""Entry points that train the models on a warehouse or a directory of source files.

`target` is the output warehouse for models, scores and test metrics. If it is omitted, the job does a
trial run that writes to the shared checkpoint directory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winledger.dataset import open_data
from winledger.defaults import AS_OF, FORECAST_QUARTER, TRAINING_CUTOFF
from winledger.models import predictions
from winledger.models.quarter_outlook import forecast_quarter_outlook
from winledger.models.ratings import compute_adjusted_ratings
from winledger.models.revenue_forecast import forecast_rep_revenue
from winledger.models.segments import segment_accounts
from winledger.models.suggestions import suggest_products
from winledger.storage.warehouse import MODELS, Warehouse


def adjusted_rep_ratings(
    spark: SparkSession, data_dir: str, penalty: float = 10.0
) -> DataFrame:
    """Rate reps by win rate, controlling for account and product effects."""
    return compute_adjusted_ratings(open_data(spark, data_dir).deals(), penalty)


def win_probability_model(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Train on closed deals and predict a win probability for every open deal."""
    return predictions.predict_win_probabilities(
        Warehouse(spark, target), open_data(spark, data_dir).fact(), cutoff
    )


def deal_value_model(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict each open deal's value if won, improving on the list price baseline."""
    return predictions.predict_deal_values(
        Warehouse(spark, target), open_data(spark, data_dir).fact(), cutoff
    )


def days_to_close_model(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict the number of days from engagement to a win for each engaged open deal."""
    return predictions.days_to_close(
        Warehouse(spark, target), open_data(spark, data_dir).fact(), cutoff
    )


def account_segments(
    spark: SparkSession, data_dir: str, target: str | None = None, k: int = 4
) -> DataFrame:
    """Cluster accounts into segments by company size, age and purchase count."""
    dataset = open_data(spark, data_dir)
    return segment_accounts(
        Warehouse(spark, target), dataset.deals(), dataset.staged("accounts"), k
    )


def rep_revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    quarter: str = FORECAST_QUARTER,
) -> DataFrame:
    """Forecast each rep's won revenue for a quarter, and store the MAE of the forecast and a prior-quarter baseline."""
    dataset = open_data(spark, data_dir)
    forecasts = forecast_rep_revenue(
        dataset.deals(), dataset.staged("sales_teams"), quarter
    )
    prediction_cols = {
        "forecast": F.col("forecast_revenue"),
        "prior_quarter": F.col("prior_revenue"),
    }
    errors = predictions.compute_mean_absolute_errors(
        forecasts, "actual_revenue", **prediction_cols
    )
    Warehouse(spark, target).store(MODELS, "revenue_forecast_quality", errors)
    return forecasts


def next_product_suggestions(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Suggest five products that each customer has not bought yet."""
    dataset = open_data(spark, data_dir)
    warehouse = Warehouse(spark, target)
    return suggest_products(
        warehouse,
        dataset.deals(),
        dataset.staged("accounts"),
        dataset.staged("products"),
        cutoff,
    )


def quarter_hit_probability(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, earlier_quarters: int = 4
) -> DataFrame:
    """Estimate each office's expected revenue and probability of reaching this quarter's quota."""
    dataset = open_data(spark, data_dir)
    return forecast_quarter_outlook(
        dataset.deals(),
        dataset.changes(),
        dataset.dimensions(),
        dataset.raw("quotas"),
        as_of,
        earlier_quarters,
    )
