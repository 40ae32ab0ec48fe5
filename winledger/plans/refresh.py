"""Daily refresh of the raw, staging and analytics layers from CSV exports, resumable after a failure at any point.

Each derived table records the versions of its input tables. It is rebuilt only when one of
those versions changes, so a retry skips the tables that the previous attempt completed.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from winledger.layers import aggregates, raw
from winledger.layers.fact import sales_fact
from winledger.layers.staging import stage, staging_table_name
from winledger.operators.frames import run_concurrently, union_all
from winledger.plans import layout
from winledger.plans.file_loads import LEDGER_TABLE
from winledger.quality import counts, integrity, profiles
from winledger.sources.schemas import DIMENSION_NAME_COLUMNS, EXPORTS
from winledger.storage.scratch import ScratchTable, temporaries
from winledger.storage.tables import TableVersion
from winledger.storage.warehouse import ANALYTICS, QUALITY, RAW, STAGING, Warehouse

# Callback invoked with a table's name and written rows before they are published. Raising aborts the run.
Audit = Callable[[str, DataFrame], None]


@dataclass(frozen=True)
class DerivedTable:
    """Definition of a derived table: its location, input tables, transformation and writer."""

    layer: str
    name: str
    inputs: Sequence[tuple[str, str]]
    compute: Callable[..., DataFrame]
    write: Callable[..., TableVersion] = layout.draft_whole


def _build_fact(deals: DataFrame, *dimensions: DataFrame) -> DataFrame:
    return sales_fact(deals, dict(zip(DIMENSION_NAME_COLUMNS, dimensions)))


_STAGING_INPUTS = [
    (STAGING, staging_table_name(export))
    for export in ("opportunities", *DIMENSION_NAME_COLUMNS)
]
_FACT_INPUTS = [(ANALYTICS, "sales_fact")]

# Tables in the same phase are independent of each other and are written concurrently.
REFRESH_PHASES = (
    [
        DerivedTable(
            STAGING, staging_table_name(name), [(RAW, name)], partial(stage, name)
        )
        for name in EXPORTS
    ],
    [
        DerivedTable(
            ANALYTICS, "sales_fact", _STAGING_INPUTS, _build_fact, layout.draft_fact
        )
    ],
    [
        DerivedTable(
            ANALYTICS,
            "quarterly_metrics_agg",
            _FACT_INPUTS,
            aggregates.quarterly_metrics,
            layout.draft_by_quarter,
        ),
        DerivedTable(
            ANALYTICS, "rep_performance_agg", _FACT_INPUTS, aggregates.rep_scorecard
        ),
    ],
)
DERIVED_TABLES = [derived for phase in REFRESH_PHASES for derived in phase]


def refresh(
    warehouse: Warehouse, source_folder: str, audit: Audit | None = None
) -> None:
    """Overwrite all eleven tables from the CSV exports in `source_folder`, and record the quality check results."""
    if warehouse.table(RAW, LEDGER_TABLE).exists():
        raise ValueError(
            f"{warehouse.root} is loaded file by file; replacing its raw tables would void the ledger"
        )
    raw.ingest_csv(warehouse, source_folder)
    rebuild(warehouse, audit=audit)
    record_checks(warehouse)


def rebuild(
    warehouse: Warehouse, force: bool = False, audit: Audit | None = None
) -> list[str]:
    """Rebuild stale staging and analytics tables from the raw layer, and return the names of those rebuilt.

    `force` also rebuilds up-to-date tables, which is needed after a change to the transformation logic.
    """
    attempt = _get_next_attempt(warehouse)
    rebuilt_tables = []
    for phase in REFRESH_PHASES:
        drafts = run_concurrently(
            partial(_write_and_audit, warehouse, derived, attempt, force, audit)
            for derived in phase
        )
        for derived, draft in zip(phase, drafts):
            if draft:
                warehouse.publish(derived.layer, derived.name, draft)
                rebuilt_tables.append(derived.name)
            else:
                warehouse.register(derived.layer, derived.name)
    return rebuilt_tables


def rebuild_table(
    warehouse: Warehouse, name: str, audit: Audit | None = None
) -> DataFrame:
    """Rebuild one derived table from its stored direct inputs, even if they are stale, and return its rows."""
    derived_by_name = {derived.name: derived for derived in DERIVED_TABLES}
    if name not in derived_by_name:
        raise ValueError(
            f"{name!r} is not a derived table; those are: {', '.join(derived_by_name)}"
        )
    derived = derived_by_name[name]
    warehouse.publish(
        derived.layer,
        name,
        _write_and_audit(warehouse, derived, _get_next_attempt(warehouse), True, audit),
    )
    return warehouse.read(derived.layer, name)


def find_stale_tables(warehouse: Warehouse) -> list[str]:
    """Return the names of derived tables that are missing or have a newer or stale input."""
    stale_tables = []
    for derived in DERIVED_TABLES:
        built_from = (
            warehouse.table(derived.layer, derived.name)
            .current()
            .marks.get("built_from")
        )
        inputs_changed = built_from != [
            warehouse.table(*source).current().number for source in derived.inputs
        ]
        if inputs_changed or any(name in stale_tables for _, name in derived.inputs):
            stale_tables.append(derived.name)
    return stale_tables


def get_table_status(warehouse: Warehouse) -> DataFrame:
    """Return each derived table's row count, the `attempt` that wrote it, its `is_stale` flag and its `list_value`.

    `list_value` is the sum of list prices, which shows how far downstream a new price list has propagated.
    """
    stale_tables = find_stale_tables(warehouse)

    def build_status_row(derived: DerivedTable) -> DataFrame:
        table = warehouse.table(derived.layer, derived.name)
        version = table.current()
        price_columns = [
            name
            for name in ("sales_price", "list_price", "open_value")
            if name in version.schema.names
        ]
        return table.read(version).selectExpr(
            f"'{derived.name}' AS table_name",
            "count(*) AS row_count",
            f"bigint({version.marks.get('attempt', 0)}) AS attempt",
            f"{derived.name in stale_tables} AS is_stale",
            (
                f"nvl(sum({price_columns[0]}), 0) AS list_value"
                if price_columns
                else "bigint(NULL) AS list_value"
            ),
        )

    return union_all(map(build_status_row, DERIVED_TABLES))


def record_checks(warehouse: Warehouse) -> None:
    """Run row count, null and integrity checks on the current tables and store the results in the quality layer."""
    tables = {export: warehouse.read(RAW, export) for export in EXPORTS}
    tables |= {
        derived.name: warehouse.read(derived.layer, derived.name)
        for derived in DERIVED_TABLES
    }
    staging_tables = {name: tables[name] for _, name in _STAGING_INPUTS}

    def check_keys() -> None:
        dimensions = {
            name: tables[staging_table_name(name)] for name in DIMENSION_NAME_COLUMNS
        }
        with ScratchTable(
            integrity.compute_key_usage(tables["stg_opportunities"], dimensions)
        ) as key_usage:
            warehouse.store(
                QUALITY,
                "referential_integrity",
                integrity.referential_integrity(key_usage.rows),
            )
            warehouse.store(
                QUALITY, "duplicate_keys", integrity.duplicate_keys(key_usage.rows)
            )

    run_concurrently(
        [
            check_keys,
            lambda: warehouse.store(
                QUALITY, "row_reconciliation", counts.row_reconciliation(tables)
            ),
            lambda: warehouse.store(
                QUALITY, "null_counts", profiles.null_counts(staging_tables)
            ),
        ]
    )


def _get_next_attempt(warehouse: Warehouse) -> int:
    versions = [
        warehouse.table(derived.layer, derived.name).current()
        for derived in DERIVED_TABLES
    ]
    return 1 + max(version.marks.get("attempt", 0) for version in versions)


def _write_and_audit(
    warehouse: Warehouse,
    derived: DerivedTable,
    attempt: int,
    force: bool,
    audit: Audit | None,
) -> TableVersion | None:
    """Write and audit the next version of a table; return None if it is up to date and `force` is not set."""
    table = warehouse.table(derived.layer, derived.name)
    sources = [warehouse.table(*source) for source in derived.inputs]
    versions = [source.current() for source in sources]
    built_from = [version.number for version in versions]
    if not force and table.current().marks.get("built_from") == built_from:
        return None

    input_dfs = [
        source.read(version).drop("loaded_at")
        for source, version in zip(sources, versions)
    ]
    with temporaries():
        output_df = warehouse.stamped(derived.compute(*input_dfs))
        draft = derived.write(
            table, output_df, input_dfs[0], built_from=built_from, attempt=attempt
        )
    if audit:
        audit(derived.name, table.read(draft))
    return draft
