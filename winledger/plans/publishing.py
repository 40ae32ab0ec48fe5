"""Publish the fact table that all dashboards depend on."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame

from winledger.layers.fact import sales_fact
from winledger.layers.staging import staging_table_name
from winledger.operators.frames import create_literal_df, run_concurrently
from winledger.plans.layout import draft_fact
from winledger.plans.refresh import Audit
from winledger.quality import QualityError, integrity
from winledger.quality.gate import CheckResult, run_checks
from winledger.sources.schemas import DIMENSION_NAME_COLUMNS
from winledger.storage.warehouse import ANALYTICS, QUALITY, RAW, STAGING, Warehouse

FACT_TABLE = "sales_fact"
GATE_RESULTS_TABLE = "gate_results"


def publish_fact(
    warehouse: Warehouse, deals: DataFrame, dimensions: Mapping[str, DataFrame]
) -> None:
    """Overwrite the fact table, but only if the new version has exactly one row per staged deal."""
    table = warehouse.table(ANALYTICS, FACT_TABLE)
    warehouse.publish(
        ANALYTICS,
        FACT_TABLE,
        draft_fact(table, warehouse.stamped(sales_fact(deals, dimensions)), deals),
    )


def publish_fact_with_report(
    warehouse: Warehouse, deals: DataFrame, dimensions: Mapping[str, DataFrame]
) -> None:
    """Run `publish_fact` and concurrently store a report of the dimension keys that needed deduplication."""
    store_report = partial(
        warehouse.store, QUALITY, "repeated_keys", integrity.repeated_keys(dimensions)
    )
    run_concurrently(
        [partial(publish_fact, warehouse, deals, dimensions), store_report]
    )


def publish_fact_if_passed(
    warehouse: Warehouse,
    deals: DataFrame,
    dimensions: Mapping[str, DataFrame],
    checks: Sequence[CheckResult],
    allowed_percent: float,
) -> DataFrame:
    """Run `publish_fact` if all `checks` are within the failure threshold; otherwise keep the current version.

    Returns the stored check results, which show why publishing was blocked if it was.
    """
    if not _record_gate_results(warehouse, checks, allowed_percent):
        publish_fact(warehouse, deals, dimensions)
    return warehouse.read(QUALITY, GATE_RESULTS_TABLE)


def build_fact_quality_gate(warehouse: Warehouse, allowed_percent: float) -> Audit:
    """Build an audit callback that aborts the daily run before the fact table is published if any check fails."""

    def audit(table_name: str, _df: DataFrame) -> None:
        if table_name == FACT_TABLE:
            dimensions = {
                name: warehouse.read(STAGING, staging_table_name(name))
                for name in DIMENSION_NAME_COLUMNS
            }
            checks = run_checks(warehouse.read(RAW, "opportunities"), dimensions)
            if failed_checks := _record_gate_results(
                warehouse, checks, allowed_percent
            ):
                raise QualityError(
                    f"{FACT_TABLE} was not published: {', '.join(failed_checks)} failed"
                )

    return audit


def _record_gate_results(
    warehouse: Warehouse, checks: Sequence[CheckResult], allowed_percent: float
) -> list[str]:
    """Store the results of all checks, and return the names of those that failed."""
    failed_checks = [
        check.name for check in checks if not check.passes(allowed_percent)
    ]
    results_df = create_literal_df(
        warehouse.spark,
        [
            (*check, check.name not in failed_checks, not failed_checks)
            for check in checks
        ],
        "check_name string, failing bigint, checked bigint, passed boolean, published boolean",
    )
    warehouse.store(QUALITY, GATE_RESULTS_TABLE, results_df.coalesce(1))
    return failed_checks
