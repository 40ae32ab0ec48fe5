"""Reports on the billing system's bookings. Monetary values remain decimals until the final output."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from winledger.functions.arithmetic import total
from winledger.functions.metrics import annual_value, if_won
from winledger.functions.periods import month_number, month_start_from_number, utc_date
from winledger.functions.text import is_not_blank, match_key
from winledger.operators.frames import explode_variants, alias_columns, union_all

# The `month_number` of January 10000. Contract end months are capped at this value.
_MAX_MONTH_INDEX = 120_000

# Reconciliation status of a deal ID, derived from its CRM and billing aggregates.
RECONCILIATION_STATUS_SQL = """
    CASE WHEN booking_count = 0 THEN 'not_booked'
         WHEN crm_rows = 0 THEN 'not_in_crm'
         WHEN won_rows = 0 THEN 'not_won'
         WHEN abs(booked_amount - crm_value) < 1 THEN 'matched'
         ELSE 'amount_differs' END"""


def deduplicate_bookings(bookings: DataFrame, *columns: str) -> DataFrame:
    """Return distinct rows of `booking_id` and `columns`. The feed redelivers some bookings as exact duplicates."""
    return bookings.select("booking_id", *columns).distinct()


def compute_annual_contract_values(bookings: DataFrame) -> DataFrame:
    """Compute each booking's annual contract value (ACV), which is null without an amount or a term."""
    amount = F.col("amount")
    months = F.col("contract_months")
    return deduplicate_bookings(
        bookings, "opportunity_id", "amount", "contract_months"
    ).withColumns(
        {
            "amount": amount.cast("double"),
            "contract_months": months.cast("bigint"),
            "acv": annual_value(amount, months).cast("double"),
        }
    )


def reconcile_bookings(deals: DataFrame, bookings: DataFrame) -> DataFrame:
    """Reconcile won CRM deals against billing bookings, assigning a status to each deal ID.

    The sources are unioned and aggregated, so duplicate IDs on either side cannot cause join fan-out.
    """
    crm = deals.select(
        "opportunity_id", "is_won", if_won("close_value").alias("won_value")
    )
    per_deal = (
        union_all([crm, deduplicate_bookings(bookings, "opportunity_id", "amount")])
        .groupBy("opportunity_id")
        .agg(
            *alias_columns(
                crm_rows=F.count("is_won"),
                won_rows=F.count_if("is_won"),
                crm_value=total("won_value"),
                booking_count=F.count("booking_id"),
                booked_amount=total("amount"),
            )
        )
    )
    return per_deal.filter("won_rows > 0 OR booking_count > 0").selectExpr(
        "opportunity_id",
        "won_rows",
        "crm_value",
        "booking_count",
        "double(booked_amount) AS booked_amount",
        "double(booked_amount - crm_value) AS difference",
        f"{RECONCILIATION_STATUS_SQL} AS status",
    )


def build_contract_value_bridge(bookings: DataFrame) -> DataFrame:
    """Build the monthly ACV bridge: new, expansion, contraction and churned value, plus the closing balance.

    Each contract is modeled as a start and an end event rather than one row per active month.
    """
    start_month = month_number(utc_date("booked_at"))
    end_month = F.least(
        start_month + F.col("contract_months").cast("bigint"), F.lit(_MAX_MONTH_INDEX)
    )
    valid_bookings = bookings.filter(
        is_not_blank("account") & F.expr("amount IS NOT NULL AND contract_months > 0")
    )
    contracts = deduplicate_bookings(
        valid_bookings, "account", "amount", "contract_months", "booked_at"
    ).withColumn(
        "acv",
        annual_value(F.col("amount"), F.col("contract_months")).cast("decimal(18,2)"),
    )
    events = [
        {
            "month": start_month.cast("bigint"),
            "change": F.col("acv"),
            "is_start": F.lit(True),
        },
        {"month": end_month, "change": -F.col("acv"), "is_start": F.lit(False)},
    ]
    movements = (
        contracts.select(
            match_key("account").alias("account_key"), explode_variants(events)
        )
        .groupBy("account_key", "month")
        .agg(*alias_columns(change=F.sum("change"), has_start=F.bool_or("is_start")))
        .withColumn(
            "after",
            F.sum("change").over(Window.partitionBy("account_key").orderBy("month")),
        )
    )
    change = F.col("change")
    was_active = F.col("after") != change
    is_active = F.col("after") != 0
    movement_conditions = {
        "new_value": ~was_active,
        "expansion_value": was_active & is_active & (change > 0),
        "contraction_value": was_active & is_active & (change < 0),
        "churned_value": was_active & ~is_active,
    }
    monthly = movements.groupBy("month").agg(
        *[
            total(change, condition).alias(name)
            for name, condition in movement_conditions.items()
        ],
        *alias_columns(
            change=F.sum(change),
            accounts_gained=F.count_if(is_active) - F.count_if(was_active),
            has_start=F.bool_or("has_start"),
        ),
    )
    return _forward_fill_months(monthly).select(
        month_start_from_number(F.col("shown")).alias("month_start"),
        *[
            F.expr(f"double(if(shown = month, {name}, 0)) AS {name}")
            for name in movement_conditions
        ],
        F.col("closing_value").cast("double"),
        "active_accounts",
    )


def _forward_fill_months(monthly: DataFrame) -> DataFrame:
    """Forward-fill balances across months without events, up to the last contract start month.

    The window is unpartitioned, but the input has at most one row per calendar month.
    """
    month_window = Window.orderBy("month")
    unbounded_window = month_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    last_start_month = F.max(F.when(F.col("has_start"), F.col("month"))).over(
        unbounded_window
    )
    balances = monthly.withColumns(
        {
            "closing_value": F.sum("change").over(month_window),
            "active_accounts": F.sum("accounts_gained").over(month_window),
            "holds_until": F.least(
                F.lead("month").over(month_window) - 1, last_start_month
            ),
        }
    )
    return balances.filter("month <= holds_until").selectExpr(
        "*", "explode(sequence(month, holds_until)) AS shown"
    )
