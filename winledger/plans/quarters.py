"""Incrementally merge the change feed into the published fact and aggregate tables that reports read.

Each batch scans only its deals' buckets and rewrites the partitions that those deals leave or enter.
Unchanged quarters, which hold most of the data, keep their files. A state table tracks the last
change merged for each deal, so late and duplicate changes are safe to merge. Rebuilding the fact
table discards all merges along with that state.
"""

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from winledger.dataset import StoredSalesData
from winledger.history.changes import CHANGE_ORDER, DEAL_KEY
from winledger.layers.aggregates import quarterly_metrics
from winledger.layers.fact import materialize_dimensions, sales_fact
from winledger.operators.frames import run_concurrently, union_all
from winledger.operators.joins import KeyBloomFilter, lookup_join
from winledger.plans import layout
from winledger.plans.merging import CHANGE_COLUMNS, get_applicable_changes
from winledger.plans.publishing import FACT_TABLE
from winledger.plans.refresh import rebuild_table, find_stale_tables
from winledger.session import by_default
from winledger.storage.scratch import ScratchTable, temporaries
from winledger.storage.tables import TableVersion
from winledger.storage.warehouse import ANALYTICS, STAGING, Warehouse

METRICS = "quarterly_metrics_agg"
SCORECARD = "rep_performance_agg"
# Broadcast size limit for Bloom filter false positives, and the approximate overhead per entry on top of its ID.
_MOST_SPARED_BYTES, _ENTRY_BYTES = 16 << 20, 64


def merge_into_analytics(warehouse: Warehouse, batches: Iterable[DataFrame]) -> None:
    """Merge batches of staged changes into an already built warehouse.

    The scorecard ranks every rep against all others, so it is rebuilt once, after the last batch.
    """
    with temporaries():
        quarterly_tables = IncrementalQuarterlyTables(
            warehouse, StoredSalesData(warehouse).dimensions()
        )
        for changes in batches:
            quarterly_tables.apply(changes)
    if SCORECARD in find_stale_tables(warehouse):
        rebuild_table(warehouse, SCORECARD)


class IncrementalQuarterlyTables:
    """Incrementally maintains a warehouse's published fact table and quarterly metrics from the change feed."""

    def __init__(
        self, warehouse: Warehouse, dimensions: Mapping[str, DataFrame]
    ) -> None:
        self.fact_table = warehouse.table(ANALYTICS, FACT_TABLE)
        self.metrics_table = warehouse.table(ANALYTICS, METRICS)
        if "buckets" not in self.fact_table.current().marks:
            raise FileNotFoundError(
                f"build the fact in {warehouse.root} before merging changes into it"
            )
        self._merged = warehouse.table(STAGING, "merged_changes")
        self._warehouse = warehouse
        self._dimensions = materialize_dimensions(dimensions)

    def apply(self, changes: DataFrame) -> None:
        """Merge a batch of staged changes. Replaying an applied batch is a no-op.

        The merge state is committed after the fact table, so an interrupted batch is reapplied on retry.
        """
        fact_version = self.fact_table.current()
        marks = {"merged_onto": fact_version.number, **fact_version.marks}
        bucket_col = layout.bucket_partition_name(marks["buckets"])
        earliest_by_bucket = changes.groupBy(bucket_col.alias("bucket")).agg(
            F.min(_saved_at_sort_key()).alias("earliest")
        )
        buckets, min_changed_at = earliest_by_bucket.agg(
            F.collect_list("bucket"), F.min("earliest")
        ).first()
        if self._merged.current().marks.get("merged_onto") != marks["merged_onto"]:
            self._merged.replace(
                changes.select(*DEAL_KEY, *CHANGE_ORDER).limit(0),
                merged_onto=marks["merged_onto"],
            )

        state_df = self._merged.read(parts=buckets)
        # State rows older than the whole batch cannot supersede any of its changes.
        recent_state_df = state_df.filter(_saved_at_sort_key() >= min_changed_at)
        merge_columns = [
            name
            for name in changes.columns
            if name in (*fact_version.schema.names, *CHANGE_COLUMNS)
        ]
        applicable_changes = get_applicable_changes(
            recent_state_df, changes.select(*merge_columns)
        )
        with temporaries(), ScratchTable(
            applicable_changes, deals=F.count("*")
        ) as batch:
            if batch.measures["deals"]:
                updated_state_df = _replace_deal_rows(
                    state_df, batch.rows, batch.rows.select(*state_df.columns)
                )
                write_state_draft = partial(
                    self._merged.draft_parts,
                    updated_state_df,
                    bucket_col,
                    buckets,
                    merged_onto=marks["merged_onto"],
                )
                with by_default(changes.sparkSession, layout.JOIN_SETTINGS):
                    fact_draft, state_draft = run_concurrently(
                        [
                            partial(
                                self._draft_fact, fact_version, batch, buckets, marks
                            ),
                            write_state_draft,
                        ]
                    )
                self._warehouse.publish(ANALYTICS, FACT_TABLE, fact_draft)
                self._merged.publish(state_draft)
        self.update_metrics()

    def update_metrics(self) -> None:
        """Recompute metrics for the quarters whose fact files have changed since the metrics were built.

        This also recovers from a run that failed between publishing the fact table and the metrics.
        """
        fact_version = self.fact_table.current()
        metrics_version = self.metrics_table.current()
        built_from = metrics_version.marks.get("built_from")
        if built_from == [fact_version.number]:
            return
        previous_partitions = (
            self.fact_table.version(built_from[0]).parts if built_from else {}
        )
        stale_quarters = {
            layout.parse_fact_partition_name(name)[1]
            for name, _ in fact_version.parts.items() ^ previous_partitions.items()
        }
        partitions = [
            name
            for name in fact_version.parts
            if layout.parse_fact_partition_name(name)[1] in stale_quarters
        ]
        metrics_df = self._warehouse.stamped(
            quarterly_metrics(self.fact_table.read(fact_version, partitions))
        )
        replaced = stale_quarters if built_from else metrics_version.parts
        marks = {**metrics_version.marks, "built_from": [fact_version.number]}
        draft = self.metrics_table.draft_parts(
            metrics_df, layout.quarter_partition_name(), replaced, **marks
        )
        self._warehouse.publish(ANALYTICS, METRICS, draft)

    def _draft_fact(
        self,
        fact_version: TableVersion,
        batch: ScratchTable,
        buckets: list[str],
        marks: dict,
    ) -> TableVersion:
        """Rewrite the affected partitions. Unchanged rows are copied directly, so shuffles scale with batch size."""
        bloom_filter = KeyBloomFilter(batch.rows, DEAL_KEY, batch.measures["deals"])
        upserts = batch.rows.filter("NOT is_deleted")
        partition_col = layout.fact_partition_name(marks["buckets"]).alias("part")
        candidate_partitions = [
            name
            for name in fact_version.parts
            if layout.parse_fact_partition_name(name)[0] in buckets
        ]
        candidates = bloom_filter.possible(
            self.fact_table.read(fact_version, candidate_partitions)
        ).select(*DEAL_KEY, partition_col)
        # Record the partition of each changed deal and the ID of each Bloom filter false positive.
        classified_df = lookup_join(
            candidates, batch.rows.selectExpr(*DEAL_KEY, "true AS leaves"), DEAL_KEY
        ).selectExpr(
            "if(leaves, part, NULL) AS part",
            "if(leaves, NULL, opportunity_id) AS opportunity_id",
        )
        rewrite_plan_df = union_all(
            [classified_df, sales_fact(upserts, {}).select(partition_col)]
        ).distinct()
        false_positive_bytes = F.coalesce(
            F.sum(F.octet_length(*DEAL_KEY) + _ENTRY_BYTES), F.lit(0)
        )
        with ScratchTable(
            rewrite_plan_df,
            touched=F.collect_set("part"),
            spared_bytes=false_positive_bytes,
        ) as rewrite_plan:
            affected_partitions = rewrite_plan.measures["touched"]
            false_positives = rewrite_plan.rows.filter("part IS NULL").select(*DEAL_KEY)
            stored_df = self.fact_table.read(fact_version, affected_partitions)
            to_repartition_df = self._warehouse.stamped(
                sales_fact(upserts, self._dimensions)
            ).select(*fact_version.schema.names)
            if rewrite_plan.measures["spared_bytes"] <= _MOST_SPARED_BYTES:
                broadcast_df = F.broadcast(
                    false_positives.withColumn("is_spared", F.lit(True))
                )
                flagged_df = lookup_join(
                    stored_df, broadcast_df, DEAL_KEY, nulls_match=True
                )
                passthrough_df = bloom_filter.ruled_out(
                    flagged_df, also="is_spared"
                ).drop("is_spared")
            else:
                retained_df = lookup_join(
                    bloom_filter.possible(stored_df),
                    false_positives,
                    DEAL_KEY,
                    "inner",
                    nulls_match=True,
                )
                passthrough_df, to_repartition_df = bloom_filter.ruled_out(
                    stored_df
                ), retained_df.union(to_repartition_df)
            output_df = passthrough_df.union(
                layout.repartition_for_write(to_repartition_df, marks["buckets"])
            )
            return layout.draft_fact_parts(
                self.fact_table, output_df, affected_partitions, **marks
            )


def _saved_at_sort_key() -> Column:
    """Return `changed_at` as epoch microseconds, with nulls sorting first."""
    return F.coalesce(F.unix_micros("changed_at"), F.lit(-(2**63)))


def _replace_deal_rows(
    stored_df: DataFrame, deals: DataFrame, replacement_df: DataFrame
) -> DataFrame:
    return lookup_join(
        stored_df, deals.select(*DEAL_KEY), DEAL_KEY, "left_anti"
    ).unionByName(replacement_df)
