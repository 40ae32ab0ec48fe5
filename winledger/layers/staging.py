"""The staging layer: trimmed and typed rows. Each table is one filter and one projection, with no shuffle.

Staging applies no heuristic fixes. Duplicate rows are kept and unparseable values become null;
the quality checks report both.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from winledger.functions.labels import LOST, WON, clean_stage
from winledger.functions.parsing import parse_date, parse_number
from winledger.sources.schemas import SCHEMAS

# Parsers by export and column. Account revenue has no consistent unit, so it stays a string.
PARSERS = {
    "opportunities": {
        "engage_date": parse_date,
        "close_date": parse_date,
        "close_value": parse_number,
    },
    "accounts": {"year_established": parse_number, "employees": parse_number},
    "products": {"sales_price": parse_number},
    "sales_teams": {},
}


def staging_table_name(export: str) -> str:
    """Return the name of an export's staging table."""
    return f"stg_{export}"


def is_data_row(export: str) -> Column:
    """Return whether a raw row should be staged: its first column is neither null nor the column name."""
    first_column = SCHEMAS[export].names[0]
    return F.expr(f"{first_column} IS NOT NULL AND {first_column} != '{first_column}'")


def stage(export: str, raw: DataFrame, carry: Sequence[Column | str] = ()) -> DataFrame:
    """Clean and cast the rows of an export. `carry` lists additional columns to pass through.

    Deals also get a normalized stage, the flags `is_won` and `is_lost`, and `days_to_close`.
    """
    typed_df = raw.filter(is_data_row(export)).select(*carry, *_typed_columns(export))
    if export != "opportunities":
        return typed_df
    return typed_df.selectExpr(
        "*",
        f"deal_stage = '{WON}' AS is_won",
        f"deal_stage = '{LOST}' AS is_lost",
        "bigint(datediff(close_date, engage_date)) AS days_to_close",
    )


def stage_changes(changes_df: DataFrame) -> DataFrame:
    """Apply the deal staging rules to the change feed, where each row is a deal's full post-image.

    Supports streaming input. Duplicate events are kept: most jobs are unaffected by them, and
    deduplicating here would add a shuffle to every job.
    """
    expected_close_date = parse_date(F.col("expected_close_date")).alias(
        "expected_close_date"
    )
    return stage(
        "opportunities",
        changes_df,
        ["change_id", "changed_at", "received_at", "is_deleted", expected_close_date],
    )


@cache
def _typed_columns(export: str) -> tuple[Column, ...]:
    # `opportunity_id` is always compared exactly, so it is the only column left untrimmed.
    transforms = {
        "opportunity_id": lambda column: column,
        "deal_stage": clean_stage,
        **PARSERS[export],
    }
    return tuple(
        transforms.get(name, F.trim)(F.col(name)).alias(name)
        for name in SCHEMAS[export].names
    )
