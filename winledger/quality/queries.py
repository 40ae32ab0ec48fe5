"""Data quality queries over a warehouse or source directory. Queries that persist tables write to `target`."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winledger.dataset import open_data
from winledger.defaults import AS_OF
from winledger.layers.staging import PARSERS
from winledger.operators.frames import run_concurrently, union_all
from winledger.plans.publishing import FACT_TABLE, publish_fact_if_passed
from winledger.quality import (
    counts,
    feeds,
    gate,
    integrity,
    profiles,
    quarantine,
    repairs,
)
from winledger.sources.schemas import FEEDS
from winledger.storage.warehouse import ANALYTICS, QUALITY, Warehouse


def raw_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each raw export, including embedded header rows, as an initial post-load check."""
    return counts.count_table_rows(open_data(spark, data_dir).exports())


def staging_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each staging table."""
    return counts.count_table_rows(open_data(spark, data_dir).staging_tables())


def dq_row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts across all eleven tables to detect steps that drop or duplicate rows."""
    data = open_data(spark, data_dir)
    return counts.row_reconciliation(
        data.exports() | data.staging_tables() | data.countable_analytics()
    )


def stage_value_frequency(
    spark: SparkSession, data_dir: str, column: str = "deal_stage"
) -> DataFrame:
    """Count value frequencies in a raw deal column to expose embedded header rows and unexpected labels."""
    return profiles.count_value_frequencies(
        open_data(spark, data_dir).raw("opportunities"), column
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column: nulls, distinct values, padding, length and most frequent value."""
    return profiles.profile_columns(open_data(spark, data_dir).exports())


def dq_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and empty strings in every column of the staging tables."""
    return profiles.null_counts(open_data(spark, data_dir).staging_tables())


def dq_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, blank, parsed and failed values per typed column to explain nulls from safe parsing."""
    data = open_data(spark, data_dir)
    return profiles.profile_parse_failures(
        {export: data.raw(export) for export in PARSERS if PARSERS[export]}
    )


def dq_referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deals with orphan product, account or rep keys, along with unreferenced dimension entries."""
    return integrity.referential_integrity(_load_key_usage(spark, data_dir))


def dq_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate dimension keys and the extra deals and revenue that join fan-out would produce."""
    return integrity.duplicate_keys(_load_key_usage(spark, data_dir))


def orphan_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest dimension name for each unmatched name on deals, so the CRM can be corrected."""
    return integrity.suggest_orphan_matches(_load_key_usage(spark, data_dir))


def repaired_sales_fact(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the fact with accepted name repairs and the won revenue newly mapped to an office, sector or price."""
    data = open_data(spark, data_dir)
    warehouse = Warehouse(spark, target)
    return repairs.publish_repaired_fact(
        warehouse, data.deals(), data.dimensions(), data.raw("name_reviews")
    )


def dq_feed_delivery(
    spark: SparkSession, data_dir: str, late_after_hours: int = 72
) -> DataFrame:
    """Count events, duplicate deliveries and late arrivals per day for both feeds."""
    data = open_data(spark, data_dir)
    return feeds.profile_feed_delivery(
        {feed: data.raw(feed) for feed in FEEDS}, late_after_hours
    )


def dq_export_drift(
    spark: SparkSession, data_dir: str, exported_on: date = AS_OF
) -> DataFrame:
    """Report the deals and columns that differ between the CRM export and its change feed."""
    data = open_data(spark, data_dir)
    return feeds.detect_export_drift(data.deals(), data.changes(), exported_on)


def dq_deal_quarantine(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write valid and invalid deals to separate tables, and return the invalid ones with their rule violations."""
    warehouse = Warehouse(spark, target)
    quarantine.quarantine_deals(warehouse, open_data(spark, data_dir).deals())
    quarantined = warehouse.read(QUALITY, quarantine.QUARANTINE_TABLE)
    return quarantined.select(
        "opportunity_id",
        "deal_stage",
        "engage_date",
        "close_date",
        "close_value",
        "reasons",
    )


def dq_gated_publish(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run a gated fact publish in one warehouse per policy, and report check results and published row counts."""
    data = open_data(spark, data_dir)
    deals = data.deals()
    dimensions = data.dimensions()
    schema = data.fact().schema
    checks = gate.run_checks(data.raw("opportunities"), dimensions)

    def publish_with_policy(policy: str) -> DataFrame:
        warehouse = Warehouse(
            spark, target and f"{target}/{policy}", prefix=f"{policy}_"
        )
        warehouse.table(ANALYTICS, FACT_TABLE).create(schema)
        results = publish_fact_if_passed(
            warehouse, deals, dimensions, checks, gate.POLICIES[policy]
        )
        row_count = F.lit(warehouse.read(ANALYTICS, FACT_TABLE).count()).cast("bigint")
        return results.select(
            F.lit(policy).alias("policy"), "*", row_count.alias("target_rows")
        )

    return union_all(
        run_concurrently(
            partial(publish_with_policy, policy) for policy in gate.POLICIES
        )
    )


def _load_key_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    data = open_data(spark, data_dir)
    return integrity.compute_key_usage(data.deals(), data.dimensions())
