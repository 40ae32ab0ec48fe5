"""Quarantine staged deals that have duplicate IDs or fail consistency rules."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winledger.functions.labels import UNKNOWN
from winledger.operators.frames import run_concurrently
from winledger.operators.joins import lookup_join
from winledger.quality.counts import require_same_rows
from winledger.storage.scratch import ScratchTable
from winledger.storage.warehouse import QUALITY, Warehouse

PASSED_TABLE = "passed_deals"
QUARANTINE_TABLE = "quarantined_deals"

# Rule name -> SQL predicate that is true when a deal violates the rule.
RULES = {
    "repeated_id": "id_rows > 1",
    "unknown_stage": f"deal_stage = '{UNKNOWN}'",
    "closed_without_date": "(is_won OR is_lost) AND close_date IS NULL",
    "won_without_value": "is_won AND coalesce(close_value, 0) <= 0",
    "closes_before_engaging": "days_to_close < 0",
}


def quarantine_deals(warehouse: Warehouse, deals: DataFrame) -> None:
    """Split deals into passed and quarantined tables, publishing them only if no rows were lost.

    Quarantined deals get a `reasons` column with a comma-separated list of the violated rules.
    """
    tables = {
        name: warehouse.table(QUALITY, name)
        for name in (PASSED_TABLE, QUARANTINE_TABLE)
    }
    id_counts = deals.groupBy("opportunity_id").agg(F.count("*").alias("id_rows"))
    reasons = F.concat_ws(
        ",", *[F.when(F.expr(predicate), name) for name, predicate in RULES.items()]
    )
    # Materialize the duplicate IDs so their size is known; if there are few, the join avoids shuffling the deals.
    with ScratchTable(id_counts.filter("id_rows > 1")) as duplicate_ids:
        with_id_counts = lookup_join(deals, duplicate_ids.rows, ["opportunity_id"])
        checked_deals = warehouse.stamped(
            with_id_counts.withColumn("reasons", reasons).drop("id_rows")
        )
        passed, quarantined = run_concurrently(
            [
                partial(
                    tables[PASSED_TABLE].draft,
                    checked_deals.filter("reasons = ''").drop("reasons"),
                ),
                partial(
                    tables[QUARANTINE_TABLE].draft,
                    checked_deals.filter("reasons != ''"),
                ),
            ]
        )
    written = (
        tables[PASSED_TABLE]
        .read(passed)
        .unionByName(tables[QUARANTINE_TABLE].read(quarantined).drop("reasons"))
    )
    require_same_rows(deals, written, "passed and quarantined deals")
    warehouse.publish(QUALITY, PASSED_TABLE, passed)
    warehouse.publish(QUALITY, QUARANTINE_TABLE, quarantined)
