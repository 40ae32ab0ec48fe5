"""Sales funnel analysis: stage transitions, stalled deals and win probability by stage."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from winledger.functions.arithmetic import ratio
from winledger.functions.labels import OPEN_STAGES, WON
from winledger.functions.periods import MICROS_PER_DAY
from winledger.history.changes import (
    CHANGE_ORDER,
    DEAL_KEY,
    apply_over_deal_timelines,
    get_latest_changes,
)
from winledger.layers.fact import join_dimension
from winledger.operators.frames import explode_variants, alias_columns
from winledger.operators.ordering import OrderedGroups
from winledger.operators.percentiles import FREQUENCY_COLUMN, compute_exact_percentiles
from winledger.storage.scratch import materialize

DELETED = "deleted"
UNFINISHED = "none"


def stays(changes: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per contiguous interval a deal spent in a `stage`, with `extra_columns` from its first change.

    `next_stage` and `micros` (the duration in microseconds) are null while the deal is still in the stage.
    """

    def find_stage_entries(timelines: OrderedGroups, df: DataFrame) -> DataFrame:
        stage_entries = timelines.window(
            df, previous={"came_from": F.col("stage")}
        ).filter("NOT (stage <=> came_from)")
        return timelines.window(
            stage_entries, following={"next": F.struct("stage", "changed_at")}
        )

    stage = F.when(F.col("is_deleted"), DELETED).otherwise(F.col("deal_stage"))
    return apply_over_deal_timelines(
        changes, [stage.alias("stage"), *extra_columns], find_stage_entries
    ).selectExpr(
        *DEAL_KEY,
        *extra_columns,
        "stage",
        "changed_at AS entered_at",
        "next.stage AS next_stage",
        "unix_micros(next.changed_at) - unix_micros(changed_at) AS micros",
    )


def compute_stage_transitions(changes: DataFrame) -> DataFrame:
    """Compute the count, share and duration in days of each stage-to-stage transition."""
    transitions = stays(changes).selectExpr(
        "stage AS from_stage", f"nvl(next_stage, '{UNFINISHED}') AS to_stage", "micros"
    )
    count = F.sum(FREQUENCY_COLUMN)
    summary = compute_exact_percentiles(
        transitions,
        keys=["from_stage", "to_stage"],
        value="micros",
        percents={"median": 50, "p90": 90},
        also=alias_columns(
            stays=count,
            avg=F.sum(F.col("micros").cast("double") * F.col(FREQUENCY_COLUMN)) / count,
        ),
    )
    return summary.select(
        "from_stage",
        "to_stage",
        "stays",
        ratio("stays", F.sum("stays").over(Window.partitionBy("from_stage"))).alias(
            "share"
        ),
        *[
            (F.col(stat) / MICROS_PER_DAY).alias(f"{stat}_days")
            for stat in ("avg", "median", "p90")
        ],
    )


def stalled_deals(
    changes: DataFrame, products: DataFrame, as_of: Column, percentile: int = 90
) -> DataFrame:
    """Return open deals whose time in stage at `as_of` exceeds the given percentile of completed intervals there."""
    open_stage_intervals = materialize(
        stays(changes).filter(F.col("stage").isin(*OPEN_STAGES))
    )
    completed_intervals = open_stage_intervals.filter("micros IS NOT NULL")
    thresholds = compute_exact_percentiles(
        completed_intervals, ["stage"], "micros", {"threshold": percentile}
    )
    # Safe to broadcast: there is one threshold for each of the three open stages.
    stalled = (
        open_stage_intervals.filter("micros IS NULL")
        .join(F.broadcast(thresholds), "stage")
        .withColumn("waited", F.unix_micros(as_of) - F.unix_micros("entered_at"))
        .filter("waited > threshold")
    )
    latest_changes = get_latest_changes(
        changes.select(*DEAL_KEY, *CHANGE_ORDER, "sales_agent", "product")
    )
    return join_dimension(
        stalled.join(latest_changes, DEAL_KEY), "products", products
    ).selectExpr(
        "opportunity_id",
        "sales_agent",
        "stage AS deal_stage",
        "entered_at",
        f"waited / {MICROS_PER_DAY} AS days_in_stage",
        f"threshold / {MICROS_PER_DAY} AS threshold_days",
        "list_price",
    )


def stage_win_probability(changes: DataFrame, sales_teams: DataFrame) -> DataFrame:
    """Compute, per manager, the probability that a deal in each open stage is eventually won, allowing re-entry.

    Each manager's transitions form an absorbing Markov chain with three open stages. The transition counts
    fit in one row, where the chain is solved exactly by eliminating the open stages one at a time.
    """
    completed_intervals = stays(changes, "sales_agent").filter(
        F.col("stage").isin(*OPEN_STAGES) & F.isnotnull("next_stage")
    )
    target_stages = [*OPEN_STAGES, WON, "gone"]
    transitions = join_dimension(
        completed_intervals, "sales_teams", sales_teams
    ).withColumn(
        "goes_to",
        F.when(F.col("next_stage").isin(*target_stages), F.col("next_stage")).otherwise(
            "gone"
        ),
    )
    transition_counts = transitions.groupBy("manager").agg(
        *[
            F.expr(f"count_if(stage = '{source}') AS {source}_stays")
            for source in OPEN_STAGES
        ],
        *[
            F.expr(
                f"double(count_if(stage = '{source}' AND goes_to = '{target}')) AS {source}_to_{target}"
            )
            for source in OPEN_STAGES
            for target in target_stages
        ],
    )
    for index, stage in enumerate(OPEN_STAGES):
        transition_counts = transition_counts.withColumns(
            _bypass_stage(stage, target_stages[index + 1 :])
        )
    stage_probabilities = [
        {
            "deal_stage": F.lit(stage),
            "finished_stays": F.col(f"{stage}_stays"),
            "win_probability": F.expr(
                f"nvl(try_divide({stage}_to_{WON}, {stage}_to_{WON} + {stage}_to_gone), 0)"
            ),
        }
        for stage in OPEN_STAGES
    ]
    return transition_counts.select(
        "manager", explode_variants(stage_probabilities)
    ).filter("finished_stays > 0")


def _bypass_stage(stage: str, target_stages: Sequence[str]) -> dict[str, Column]:
    """Redistribute transitions into `stage` proportionally across its exits, or to `gone` if it has none."""
    outflow_sql = " + ".join(f"{stage}_to_{target}" for target in target_stages)
    shares = {
        target: f"nvl(try_divide({stage}_to_{target}, {outflow_sql}), {int(target == 'gone')})"
        for target in target_stages
    }
    return {
        f"{source}_to_{target}": F.expr(
            f"{source}_to_{target} + {source}_to_{stage} * {share}"
        )
        for source in OPEN_STAGES
        if source != stage
        for target, share in shares.items()
    }
