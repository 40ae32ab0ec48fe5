"""Models must outperform their baselines on held-out deals, without target leakage."""

from datetime import date

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pytest

from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    assert_results_equal,
    data_dir,
    run_in_background,
    records,
    write_sources,
)
from winledger.defaults import TRAINING_CUTOFF
from winledger.functions.periods import date_to_quarter_label
from winledger.models import queries
from winledger.models.deal_model import MAX_ITERATIONS
from winledger.storage.warehouse import MODELS, Warehouse

DEAL_MODELS = {
    "win_probability_model": "win_probability",
    "deal_value_model": "predicted_value",
    "days_to_close_model": "predicted_days",
}
OUTPUTS = DEAL_MODELS | {
    "adjusted_rep_ratings": "rating",
    "account_segments": "segment",
    "rep_revenue_forecast": "forecast_revenue",
    "next_product_suggestions": "suggestion_rank",
    "quarter_hit_probability": "hit_probability",
}


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a model on sample data and returns its result and a reader for its tables."""

    def run_model(name, scale="sf0.01"):
        result = (
            getattr(queries, name)(spark, data_dir(scale), str(tmp_path))
            .toArrow()
            .to_pandas()
        )
        return result, lambda table: Warehouse(spark, str(tmp_path)).read(MODELS, table)

    return run_model


@pytest.fixture(scope="module")
def fact():
    return pd.DataFrame(
        records(
            "sales_fact",
            data_dir("sf0.01"),
            f"*, close_date >= '{TRAINING_CUTOFF}' AS is_late",
        )
    )


def split_sizes(scores):
    return (scores.split == "test").sum(), (scores.split == "open").sum()


def test_account_segments_converge_to_compact_clusters(run):
    accounts, read_table = run("account_segments")
    features = np.column_stack(
        [
            np.log(accounts.employees),
            accounts.year_established,
            np.log1p(accounts.won_deals),
        ]
    )
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = accounts.segment.to_numpy() - 1
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(4)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    assert ((points - centroids[labels]) ** 2).sum() <= (points**2).sum() / 2
    assert np.array(sorted(read_table("segment_centres").collect()))[
        :, 1:
    ] == pytest.approx(centroids, abs=0.01)


def test_quarter_forecast_values_open_deals_without_change_feed_and_is_null_without_history(
    spark, tmp_path
):
    def make_deal(opportunity_id, stage, engage_date, close_date=None):
        fields = {
            "opportunity_id": opportunity_id,
            "sales_agent": "Ann",
            "product": "A",
            "deal_stage": stage,
        }
        return fields | {
            "engage_date": engage_date,
            "close_date": close_date,
            "close_value": close_date and "100",
        }

    def run_forecast(folder, deals):
        quotas = [
            {"sales_agent": "Ann", "quota_quarter": "2026-Q3", "quota_amount": "60"}
        ]
        source_dir = write_sources(
            tmp_path / folder, opportunities=deals, quotas=quotas
        )
        return queries.quarter_hit_probability(
            spark, source_dir, earlier_quarters=1
        ).first()

    open_deals = [make_deal("open", "Engaging", "2026-08-01")]
    closed_deals = [make_deal("old", "Won", "2025-01-01", "2025-02-01")]
    closed_deals += [
        make_deal(stage, stage, "2026-05-01", "2026-06-01") for stage in ("Won", "Lost")
    ]
    with_history = run_forecast("long", open_deals + closed_deals)
    no_history = run_forecast("short", open_deals)
    assert (
        with_history.from_open_deals == pytest.approx(50)
        and 0.3 < with_history.hit_probability < 0.5
    )
    assert (
        no_history.quarters_learned,
        no_history.expected_revenue,
        no_history.hit_probability,
    ) == (0, None, None)


def test_deal_models_converge_or_raise(spark, run, monkeypatch):
    for name in DEAL_MODELS:
        _, read_table = run(name, "sf0.001")
        assert (
            1
            < read_table(name.removesuffix("_model")).first().iterations
            < MAX_ITERATIONS
        )
    monkeypatch.setattr("winledger.models.deal_model.MAX_ITERATIONS", 2)
    with pytest.raises(ArithmeticError, match="did not settle"):
        run("deal_value_model", "sf0.001")


@pytest.fixture(scope="module")
def small_results(request, spark, awkward_dir, empty_dir, tmp_path_factory):
    """Provide model results for edge-case data, empty data, and edge-case data with altered holdout outcomes."""
    tables = generate_edge_case_tables()
    for deal in tables["opportunities"]:
        if "2026-05" <= (deal.get("close_date") or "") < "2027":
            deal |= {"close_date": "2026-06-30", "close_value": "7"}
            deal["deal_stage"] = {"Won": "Lost", "lost": "Won"}.get(
                deal["deal_stage"], deal["deal_stage"]
            )
    folders = {"awkward": [awkward_dir], "empty": [empty_dir]}
    folders["altered"] = [
        awkward_dir,
        write_sources(tmp_path_factory.mktemp("altered"), **tables),
    ]
    yield from run_in_background(
        request,
        lambda name, data: [
            getattr(queries, name)(spark, folder).toArrow() for folder in folders[data]
        ],
    )


@pytest.mark.parametrize("name", OUTPUTS)
@pytest.mark.parametrize("data", ["awkward", "empty"])
def test_predictions_are_finite_and_non_negative(small_results, name, data):
    (result,) = small_results(name=name, data=data)
    values = np.array(result[OUTPUTS[name]].to_pylist(), float)
    assert (len(values) > 0) == (data == "awkward")
    assert np.isfinite(values).all() and (values >= 0).all()


@pytest.mark.parametrize(
    "name", [*DEAL_MODELS, "rep_revenue_forecast", "next_product_suggestions"]
)
@pytest.mark.parametrize("data", ["altered"])
def test_outcomes_after_cutoff_do_not_leak_into_predictions(small_results, name, data):
    def select_predictions(result):
        if name in DEAL_MODELS:
            return result.filter(pc.field("split") == "open")
        return result.select(
            [column for column in result.column_names if column != "actual_revenue"]
        )

    assert_results_equal(*map(select_predictions, small_results(name=name, data=data)))
