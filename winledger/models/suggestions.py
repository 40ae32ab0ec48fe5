"""Next-product recommendations for each customer.

Customers tend to stay with a product series. A product's score is the customer's affinity for its series,
times the product's share of buyers within the series. For customers with few purchases, the affinity is
smoothed towards that of their sector.

This avoids a cross join of customers with the full catalogue. If a customer has bought `n` products from a
ranked list, the top `top_k` unpurchased ones are among its first `n + top_k`, so only those are looked up.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from winledger.functions.text import match_key
from winledger.layers.fact import deduplicate_dimension
from winledger.operators.frames import alias_columns, union_all
from winledger.operators.joins import lookup_join
from winledger.storage.scratch import ScratchTable, materialize
from winledger.storage.warehouse import MODELS, Warehouse

# Weight of the sector prior in a customer's series affinity, as a pseudo-count of purchases.
_SECTOR_WEIGHT = 2.0

_PURCHASE_KEYS = ["account_key", "product_key"]


def suggest_products(
    warehouse: Warehouse,
    deals: DataFrame,
    accounts: DataFrame,
    products: DataFrame,
    cutoff: date,
    top_k: int = 5,
) -> DataFrame:
    """Return the `top_k` highest-ranked products that each customer had not bought before `cutoff`.

    Also stores the suggestions and the number of customers who later bought one, alongside a best-seller baseline.
    """
    product_series = deduplicate_dimension("products", products).selectExpr(
        "product_key", "nvl(lower(series), '') AS series"
    )
    with ScratchTable(
        _get_purchases(deals, accounts, product_series, cutoff)
    ) as purchases:
        training_df = purchases.rows.filter("is_early")
        with ScratchTable(_rank_catalogue(product_series, training_df)) as catalogue:
            ranked = warehouse.store(
                MODELS,
                "product_suggestions",
                _rank_suggestions(training_df, catalogue.rows, top_k),
            )
        hits = ranked.join(
            purchases.rows.filter("NOT is_early"), _PURCHASE_KEYS, "left_semi"
        )
        hit_counts = [
            F.count_distinct(
                F.when(F.col(f"{source}_rank") <= top_k, F.col("account_key"))
            ).alias(f"{source}_hits")
            for source in ("suggestion", "best_seller")
        ]
        warehouse.store(MODELS, "product_suggestions_quality", hits.agg(*hit_counts))
    suggestions = ranked.filter(F.col("suggestion_rank") <= top_k)
    return suggestions.selectExpr(
        "account_key", "bigint(suggestion_rank)", "product_key"
    )


def _get_purchases(
    deals: DataFrame, accounts: DataFrame, product_series: DataFrame, cutoff: date
) -> DataFrame:
    """Return distinct purchases of known products by known accounts; `is_early` flags those before the cutoff."""
    is_before_cutoff = F.col("close_date") < cutoff
    wins = deals.filter("is_won AND close_date IS NOT NULL").select(
        *alias_columns(
            account_key=match_key("account"),
            product_key=match_key("product"),
            is_early=is_before_cutoff,
        )
    )
    sectors = deduplicate_dimension("accounts", accounts).selectExpr(
        "account_key", "nvl(lower(sector), '') AS sector"
    )
    return lookup_join(
        lookup_join(wins.distinct(), product_series, ["product_key"], "inner"),
        sectors,
        ["account_key"],
        "inner",
    )


def _rank_catalogue(product_series: DataFrame, purchases: DataFrame) -> DataFrame:
    """Compute each product's `share` of its series' buyers, and its rank within the series and overall.

    The windows span only the product catalogue, which does not grow with sales volume.
    """
    buyer_counts = purchases.groupBy("product_key").agg(F.count("*").alias("buyers"))
    series_window = Window.partitionBy("series")
    popularity_order = [F.desc("buyers"), "product_key"]
    popularity_cols = {
        "share": F.col("buyers")
        / F.greatest(F.sum("buyers").over(series_window), F.lit(1)),
        "series_place": F.row_number().over(series_window.orderBy(*popularity_order)),
        "overall_place": F.row_number().over(Window.orderBy(*popularity_order)),
    }
    return (
        product_series.join(buyer_counts, "product_key", "left")
        .fillna({"buyers": 0})
        .withColumns(popularity_cols)
    )


def _rank_suggestions(
    purchases: DataFrame, catalogue: DataFrame, top_k: int
) -> DataFrame:
    """Rank each customer's unpurchased products, keeping the `top_k` by score and the `top_k` best sellers."""
    account_window = Window.partitionBy("account_key")
    rank_cols = {
        "suggestion_rank": F.row_number().over(
            account_window.orderBy(F.desc_nulls_last("chance"), "overall_place")
        ),
        "best_seller_rank": F.row_number().over(
            account_window.orderBy("overall_place")
        ),
    }
    return (
        union_all(
            [
                _generate_candidates(purchases, catalogue, top_k),
                purchases.selectExpr(*_PURCHASE_KEYS, "1 AS bought"),
            ]
        )
        .groupBy(*_PURCHASE_KEYS)
        .agg(
            *[F.max(name).alias(name) for name in ("chance", "overall_place", "bought")]
        )
        .filter("bought IS NULL")
        .select(*_PURCHASE_KEYS, *alias_columns(**rank_cols))
        .filter(F.least(*rank_cols) <= top_k)
    )


def _generate_candidates(
    purchases: DataFrame, catalogue: DataFrame, top_k: int
) -> DataFrame:
    """Generate candidates from the top products in each purchased series, in the customer's sector, and overall."""

    def explode_top_ranks(*keys: str, rank_col: str) -> DataFrame:
        purchase_counts = purchases.groupBy("account_key", "sector", *keys).count()
        return purchase_counts.selectExpr(
            "*", f"explode(sequence(1, int(count) + {top_k})) AS {rank_col}"
        )

    sector_window = Window.partitionBy("sector")
    affinity = _SECTOR_WEIGHT * F.count("*") / F.sum(F.count("*")).over(sector_window)
    sector_affinities = purchases.groupBy("sector", "series").agg(
        affinity.alias("taste")
    )
    sector_rankings = materialize(
        sector_affinities.join(catalogue, "series")
        .withColumn("chance", _purchase_score(own_purchases=F.lit(0)))
        .withColumn(
            "sector_place",
            F.row_number().over(
                sector_window.orderBy(F.desc("chance"), "overall_place")
            ),
        )
    )
    top_series_ranks = explode_top_ranks("series", rank_col="series_place")
    series_candidates = lookup_join(
        top_series_ranks, sector_rankings, ["sector", "series", "series_place"], "inner"
    )
    candidate_dfs = [
        series_candidates.withColumn(
            "chance", _purchase_score(own_purchases=F.col("count"))
        ),
        lookup_join(
            explode_top_ranks(rank_col="sector_place"),
            sector_rankings,
            ["sector", "sector_place"],
            "inner",
        ),
        lookup_join(
            explode_top_ranks(rank_col="overall_place"),
            catalogue,
            ["overall_place"],
            "inner",
        ),
    ]
    return union_all(candidate_dfs).select(*_PURCHASE_KEYS, "chance", "overall_place")


def _purchase_score(own_purchases: Column) -> Column:
    return (own_purchases + F.col("taste")) * F.col("share")
