"""Streaming aggregation of deal totals per sales rep."""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from winledger.functions.arithmetic import totals
from winledger.functions.labels import is_open
from winledger.functions.metrics import if_won
from winledger.functions.text import match_key
from winledger.history.changes import DEAL_KEY
from winledger.layers.fact import join_dimension
from winledger.layers.staging import stage_changes
from winledger.operators.frames import alias_columns, union_all
from winledger.storage.scratch import ScratchTable
from winledger.storage.upserts import KeyedTable
from winledger.storage.warehouse import STAGING, Warehouse
from winledger.streaming.batches import LiveView, for_each_batch

_METRIC_COLUMNS = ("won_deals", "lost_deals", "open_deals", "won_revenue", "open_value")
_DELTA_SCHEMA = ", ".join(
    [
        "agent_key string",
        *[f"{name} bigint" for name in _METRIC_COLUMNS],
        "sign tinyint",
    ]
)
_TOTAL_DEALS_EXPR = "(won_deals + lost_deals + open_deals)"
_WIN_RATE_EXPR = f"double(round(try_divide(CAST(won_deals AS decimal(20, 0)) * 100, {_TOTAL_DEALS_EXPR}), 1)) AS win_rate_pct"
# State is keyed by bucket, so changing the bucket count invalidates existing checkpoints.
_NUM_BUCKETS = 2048
_MIN_INT64 = -(2**63)
# Changes to the same deal are far apart in the feed, so each task buffers this many bytes before deduplicating.
_THINNED_BYTES = 32 << 20


class RepTotals:
    """Maintains won, lost and open deal totals per rep, retracting a deal's previous contribution when it changes.

    Each deal's contribution is kept in Spark's state store, so micro-batches do not read a deals table. Only
    rows for reps whose deals changed are upserted.
    """

    def __init__(self, warehouse: Warehouse, products: DataFrame) -> None:
        self.totals = KeyedTable(warehouse.table(STAGING, "rep_totals"), ["agent_key"])
        columns = ["agent_key", *_METRIC_COLUMNS, _WIN_RATE_EXPR]
        self.shown = LiveView(
            warehouse,
            "stream_rep_totals",
            self.totals,
            columns,
            f"{_TOTAL_DEALS_EXPR} > 0",
        )
        self._warehouse = warehouse
        self._products = products

    def writer(self, change_feed: DataFrame) -> DataStreamWriter:
        """Build the stream writer that updates the totals from the raw change feed."""
        enriched_df = join_dimension(
            stage_changes(change_feed), "products", self._products
        )
        changes_df = enriched_df.select(
            *DEAL_KEY,
            F.unix_micros("changed_at").alias("saved_at"),
            "change_id",
            *_build_contribution_columns(),
        )
        changes_df = changes_df.fillna(_MIN_INT64, ["saved_at", "change_id"]).fillna(
            0, _METRIC_COLUMNS
        )
        return for_each_batch(
            _compute_deltas(changes_df),
            self._warehouse,
            "rep_totals",
            self.write_batch,
            self.shown,
        )

    def write_batch(self, deltas_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch's deltas to the totals, adding new contributions and subtracting previous ones.

        A retry recomputes the same deltas from the same state, so the upsert is skipped if the batch was already applied.
        """
        signed_exprs = [f"sign * {name} AS {name}" for name in _METRIC_COLUMNS]
        signed_df = deltas_df.where(f"{_TOTAL_DEALS_EXPR} > 0").selectExpr(
            "agent_key", *signed_exprs
        )
        with ScratchTable(_aggregate_by_agent(signed_df)) as agent_deltas:
            if not self.totals.table.has_batch(batch_id):
                self.totals.create(agent_deltas.rows.schema)
                existing_df = self.totals.rows_for(
                    agent_deltas.rows.select("agent_key")
                )
                self.totals.upsert(
                    _aggregate_by_agent(union_all([existing_df, agent_deltas.rows])),
                    batch=batch_id,
                )

    def result(self) -> DataFrame:
        """Return the totals for reps with at least one deal."""
        return self.shown.read()


def _compute_deltas(changes_df: DataFrame) -> DataFrame:
    """For each micro-batch, emit each changed deal's latest metrics with `sign` 1 and its previous metrics with -1.

    Each Python UDF call costs about a millisecond, so state is keyed by hash bucket rather than by deal.
    """
    schema = to_arrow_schema(changes_df.schema)

    def update_bucket_state(
        _bucket: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        state_table = (
            pa.ipc.open_stream(state.get[0]).read_all()
            if state.exists
            else schema.empty_table()
        )
        incoming_tables = (
            pa.table([pdf[name].to_numpy() for name in schema.names], schema=schema)
            for pdf in pdfs
        )
        combined_table = pa.concat_tables(
            [state_table, *incoming_tables]
        ).combine_chunks()
        is_latest = _get_latest_mask(combined_table)
        signs = is_latest.astype(np.int8)
        signs[: len(state_table)] -= 1
        if len(changed_indices := np.flatnonzero(signs)):
            state.update((_serialize_records(combined_table.filter(is_latest)),))
            contributions = {
                name: combined_table[name].take(changed_indices).to_numpy()
                for name in ("agent_key", *_METRIC_COLUMNS)
            }
            yield pd.DataFrame({**contributions, "sign": signs[changed_indices]})

    # Deduplicate within each task before the shuffle so a deal with many changes does not cause partition skew.
    deduplicated_df = changes_df.mapInArrow(
        _deduplicate_record_batches, changes_df.schema
    )
    buckets = deduplicated_df.withColumn(
        "bucket", F.pmod(F.xxhash64(*DEAL_KEY), F.lit(_NUM_BUCKETS))
    ).groupBy("bucket")
    return buckets.applyInPandasWithState(
        update_bucket_state,
        _DELTA_SCHEMA,
        "saves binary",
        "append",
        GroupStateTimeout.NoTimeout,
    )


def _deduplicate_record_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the latest record for each deal within each buffered chunk of a task's rows."""
    buffer, buffered_bytes = [], 0
    for batch in chain(batches, [None]):
        if buffer and (batch is None or buffered_bytes >= _THINNED_BYTES):
            records = pa.Table.from_batches(buffer)
            yield from records.filter(_get_latest_mask(records)).to_batches()
            buffer, buffered_bytes = [], 0
        if batch is not None:
            buffer.append(batch)
            buffered_bytes += batch.nbytes


def _get_latest_mask(records: pa.Table) -> np.ndarray:
    """Return a boolean mask selecting each deal's latest record, keeping the first occurrence of duplicates."""
    encoded_ids = records["opportunity_id"].combine_chunks().dictionary_encode()
    codes = encoded_ids.indices.to_numpy()
    row_indices = np.arange(len(records))
    for sort_key in (
        records["saved_at"].to_numpy(),
        records["change_id"].to_numpy(),
        -row_indices,
    ):
        max_per_deal = np.full(len(encoded_ids.dictionary), _MIN_INT64)
        np.maximum.at(max_per_deal, codes[row_indices], sort_key[row_indices])
        row_indices = row_indices[
            sort_key[row_indices] == max_per_deal[codes[row_indices]]
        ]
    return np.bincount(row_indices, minlength=len(records)) > 0


def _serialize_records(records: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, records.schema, options=options) as writer:
        writer.write_table(records)
    return sink.getvalue().to_pybytes()


def _aggregate_by_agent(df: DataFrame) -> DataFrame:
    return df.groupBy("agent_key").agg(*totals(*_METRIC_COLUMNS))


def _build_contribution_columns() -> list[Column]:
    """Build the agent key and metric columns for a deal's contribution after a change; all are null for deleted deals."""
    column_exprs = dict(
        agent_key=match_key("sales_agent"),
        won_deals=F.col("is_won").cast("bigint"),
        lost_deals=F.col("is_lost").cast("bigint"),
        open_deals=is_open().cast("bigint"),
        won_revenue=if_won("close_value"),
        open_value=F.when(is_open(), F.col("list_price")),
    )
    return [
        F.when(~F.col("is_deleted"), expr).alias(name)
        for name, expr in column_exprs.items()
    ]
