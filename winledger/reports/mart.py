"""Data mart combining quota, forecast, CRM revenue and billed bookings into a single source of truth."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winledger.dataset import SalesData
from winledger.functions.arithmetic import total, totals
from winledger.functions.metrics import if_won
from winledger.functions.periods import quarter_label, utc_date
from winledger.functions.text import filled_key
from winledger.layers.fact import join_dimension
from winledger.operators.frames import alias_columns, run_concurrently, union_all
from winledger.operators.joins import lookup_join
from winledger.quality import QualityError
from winledger.reports.billing import RECONCILIATION_STATUS_SQL, deduplicate_bookings
from winledger.reports.targets import get_first_and_last_forecasts, get_effective_quotas
from winledger.storage.scratch import ScratchTable
from winledger.storage.warehouse import ANALYTICS, STAGING, Warehouse

_STATUSES_BY_GAP = {
    "matched_gap": ["matched"],
    "differing_gap": ["amount_differs"],
    "unbooked_gap": ["not_booked"],
    "unwon_gap": ["not_won", "not_in_crm"],
}
_SOURCE_TOTALS = ["quota", "last_forecast", "crm_revenue", "booked_amount"]


def publish_mart(warehouse: Warehouse, data: SalesData) -> DataFrame:
    """Stage quotas, forecasts and bookings, and publish `all_sources_mart` if its totals match them and the CRM.

    The grain is one row per manager and quarter. Four gap columns break down bookings minus CRM revenue
    by each deal's reconciliation status. Monetary values are stored as decimals and returned as doubles.
    """
    staging_tables = {
        "stg_quotas": get_effective_quotas(data.raw("quotas")),
        "stg_forecast_calls": get_first_and_last_forecasts(data.raw("forecast_calls")),
        "stg_bookings": deduplicate_bookings(
            data.raw("bookings"), "opportunity_id", "amount", "booked_at"
        ),
    }
    quotas, forecasts, bookings = run_concurrently(
        partial(warehouse.store, STAGING, name, df.drop("quarter"))
        for name, df in staging_tables.items()
    )
    targets = [
        join_dimension(quotas, "sales_teams", data.staged("sales_teams")).select(
            "quota",
            *alias_columns(
                manager_key=filled_key("manager"), report_quarter=F.col("quota_quarter")
            ),
        ),
        forecasts.selectExpr(
            "manager_key", "forecast_quarter AS report_quarter", "last_forecast"
        ),
    ]
    wins = (
        data.deals()
        .filter("is_won AND close_date IS NOT NULL")
        .selectExpr("close_value AS crm_revenue")
    )
    sources = union_all(
        [quotas, forecasts, wins, bookings.selectExpr("amount AS booked_amount")]
    )

    def validate_totals(stored_mart: DataFrame) -> None:
        expected, actual = (
            df.agg(*totals(*_SOURCE_TOTALS)).first() for df in (sources, stored_mart)
        )
        if expected != actual:
            raise QualityError(
                f"all_sources_mart: expected {expected.asDict()} but found {actual.asDict()}"
            )

    with ScratchTable(
        _union_crm_and_billing(data.fact("sales_teams"), bookings)
    ) as entries:
        gap = F.expr("nvl(booked_amount, 0) - nvl(crm_value, 0)")
        mart = (
            union_all([*targets, _add_reconciliation_status(entries.rows)])
            .groupBy("manager_key", "report_quarter")
            .agg(
                *alias_columns(
                    quota=F.sum("quota"), last_forecast=F.sum("last_forecast")
                ),
                *alias_columns(
                    crm_revenue=total("crm_value"), booked_amount=total("booked_amount")
                ),
                *[
                    total(gap, F.col("status").isin(statuses)).alias(name)
                    for name, statuses in _STATUSES_BY_GAP.items()
                ],
            )
        )
        stored_mart = warehouse.store(
            ANALYTICS, "all_sources_mart", mart, validate_totals
        )
    return stored_mart.withColumns(
        {
            name: F.col(name).cast("double")
            for name in ("booked_amount", *_STATUSES_BY_GAP)
        }
    )


def _union_crm_and_billing(fact: DataFrame, bookings: DataFrame) -> DataFrame:
    """Union CRM deals with billing bookings."""
    crm_cols = alias_columns(
        manager_key=filled_key("manager"),
        report_quarter=if_won("deal_close_quarter"),
        crm_value=if_won("close_value"),
    )
    billing_cols = alias_columns(
        report_quarter=quarter_label(utc_date("booked_at")),
        booked_amount=F.col("amount"),
    )
    return union_all(
        [
            fact.select("opportunity_id", "is_won", *crm_cols),
            bookings.select("opportunity_id", "booking_id", *billing_cols),
        ]
    )


def _add_reconciliation_status(entries: DataFrame) -> DataFrame:
    """Return dated wins and bookings with their deal's `status`. Bookings take the deal's minimum `manager_key`."""
    per_deal = entries.groupBy("opportunity_id").agg(
        *totals("crm_value", "booked_amount"),
        *alias_columns(
            crm_rows=F.count("is_won"),
            won_rows=F.count_if("is_won"),
            booking_count=F.count("booking_id"),
        ),
        F.min("manager_key").alias("deal_manager"),
    )
    statuses = per_deal.selectExpr(
        "opportunity_id", "deal_manager", f"{RECONCILIATION_STATUS_SQL} AS status"
    )
    dated_entries = lookup_join(
        entries.filter("report_quarter IS NOT NULL"),
        statuses,
        ["opportunity_id"],
        nulls_match=True,
    )
    return dated_entries.withColumn(
        "manager_key", F.expr("if(booking_id IS NULL, manager_key, deal_manager)")
    )
