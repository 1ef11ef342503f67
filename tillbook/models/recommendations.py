"""Recommend products based on basket co-occurrence with a customer's previous purchases."""

from __future__ import annotations

from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    get,
    inline,
    isnull,
    least,
    lit,
    log2,
    posexplode,
    posexplode_outer,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from tillbook.functions.predicates import all_not_null
from tillbook.operators.baskets import count_product_pairs
from tillbook.operators.joins import broadcast_if_small, in_tasks, salted_join
from tillbook.operators.lines import join_sale_headers
from tillbook.operators.ordered import add_row_numbers
from tillbook.session import checkpoint

# Minimum support (shared baskets) and confidence (share of a product's baskets) for related products.
MIN_SHARED_BASKETS = 2
MIN_CONFIDENCE = 0.01

# Pseudo-count added to each product's basket count to down-weight associations from rare products.
PRIOR_BASKETS = 10

# Score of the most popular product; small enough that related products usually outrank it.
POPULARITY_SCORE = 0.001

# Scores are summed as fixed-point integers so that summation order never affects the ranking.
_SCORE_SCALE = 10**9

# Customers who need more popularity ranks than this are scored across multiple tasks, with their
# ranks generated in blocks of this size.
_RANKS_PER_BLOCK = 4096

# Related-product lists of the most popular products are broadcast up to this many entries (about
# 64 MB), counting a few entries of overhead per list. The remaining lists are joined separately, so
# neither setting affects the result.
_BROADCAST_ENTRIES = 4_000_000
_ENTRIES_PER_LIST = 6


def recommend_products(
    sale_items: DataFrame,
    sale_headers: DataFrame,
    cutoff: date,
    k: int,
    min_shared_baskets: int = MIN_SHARED_BASKETS,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Return the top ``k`` products each customer has not bought, using sales before the cutoff.

    The *confidence* of B given A is the probability that a basket containing A also contains B. B
    is related to A if they share at least ``min_shared_baskets`` baskets and the confidence is at
    least ``min_confidence``. A's confidences sum to less than its mean basket size, so it has at
    most that size divided by ``min_confidence`` related products; all of them are used.

    A candidate's score is the sum of its confidences over the customer's products it is related
    to. Popularity breaks ties and backfills lists that have too few related products.
    """
    training_headers = sale_headers.where(
        all_not_null("customer_id") & (col("sale_date") < cutoff)
    )
    line_items = join_sale_headers(sale_items, training_headers)
    purchases = checkpoint(line_items.select("sale_id", "customer_id", "product_id"))
    keys = "customer_id", "product_id"
    customer_products = checkpoint(
        in_tasks(purchases.select(*keys), purchases.count(), *keys).distinct()
    )

    related_products = _find_related_products(
        purchases, min_shared_baskets, min_confidence
    )
    negated_buyer_counts = customer_products.groupBy("product_id").agg(
        (-count("*")).alias("falling")
    )
    ranking = add_row_numbers(negated_buyer_counts, "rank", ["falling", "product_id"])
    # The top ``depth`` ranks are enough to include ``k`` products the customer has not bought.
    depths = checkpoint(
        customer_products.groupBy("customer_id").agg((count("*") + k).alias("depth"))
    )

    is_heavy = col("depth") > _RANKS_PER_BLOCK
    heavy_buyers = broadcast_if_small(depths.where(is_heavy))
    regular_purchases, heavy_purchases = (
        customer_products.join(heavy_buyers, "customer_id", how)
        for how in ("anti", "semi")
    )
    regular_candidates = _generate_partitioned_candidates(
        regular_purchases, depths.where(~is_heavy), related_products, ranking
    )
    if heavy_buyers.isEmpty():
        return _top_k_per_customer(regular_candidates, k)
    heavy_candidates = _generate_heavy_buyer_candidates(
        heavy_purchases, depths.where(is_heavy), related_products, ranking
    )
    return _top_k_per_customer(regular_candidates, k).union(
        _top_k_per_customer(heavy_candidates, k)
    )


def _top_k_per_customer(candidates: DataFrame, k: int) -> DataFrame:
    """Return each customer's top ``k`` products from candidates (customer_id, product_id, points)."""
    rank_window = Window.partitionBy("customer_id").orderBy(
        desc("points"), "product_id"
    )
    # A row with null points marks a product the customer has already bought, which excludes it.
    return (
        candidates.groupBy("customer_id", "product_id")
        .agg(F.sum("points").alias("points"), bool_or(isnull("points")).alias("bought"))
        .where(~col("bought"))
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= k)
        .select(
            "customer_id",
            "place",
            "product_id",
            (col("points") / _SCORE_SCALE).alias("score"),
        )
    )


def _to_fixed_point(score: Column) -> Column:
    return (score * _SCORE_SCALE).cast("bigint").alias("points")


def _smoothed_confidence(shared_baskets: Column) -> Column:
    return shared_baskets / (col("baskets") + PRIOR_BASKETS)


def _find_related_products(
    purchases: DataFrame, min_shared_baskets: int, min_confidence: float
) -> DataFrame:
    """Return each product's basket count, related products and co-occurrence counts.

    These are the ``baskets``, ``companions`` and ``shared`` columns, respectively.
    """
    directed_pairs = array(
        *(
            struct(
                col(antecedent).alias("product_id"),
                col(f"n_{antecedent}").alias("baskets"),
                col(consequent).alias("companion"),
            )
            for antecedent, consequent in (("a", "b"), ("b", "a"))
        )
    )
    sorted_related = sort_array(collect_list(struct("shared", "companion")))
    return checkpoint(
        count_product_pairs(purchases, min_shared_baskets)
        .select(inline(directed_pairs), "shared")
        .where(
            _to_fixed_point(_smoothed_confidence(col("shared")))
            >= int(min_confidence * _SCORE_SCALE)
        )
        .groupBy("product_id", "baskets")
        .agg(
            sorted_related.companion.alias("companions"),
            sorted_related.shared.alias("shared"),
        )
    )


def _related_products_with_self() -> Column:
    """Append the product itself. It has no entry in ``shared``, so it gets null points."""
    return array_append(coalesce("companions", array()), col("product_id"))


def _generate_partitioned_candidates(
    customer_products: DataFrame,
    depths: DataFrame,
    related_products: DataFrame,
    ranking: DataFrame,
) -> DataFrame:
    """Generate candidates for customers who fit in a single task, partitioned by customer.

    Only one row per purchase and one per customer are shuffled. The far more numerous candidates
    are exploded in the same task that aggregates and ranks them. Lists for popular products are
    broadcast, so they are not shuffled with the purchases.
    """
    products = checkpoint(ranking.join(related_products, "product_id", "left"))
    max_broadcast_rank, n_candidates = _estimate_broadcast_cutoff_and_candidates(
        products
    )
    n_candidates += depths.agg(F.sum("depth")).first()[0] or 0
    related_lists = products.dropna(subset="companions")
    fields = ["baskets", "companions", "shared"]
    is_broadcast = col("rank") <= max_broadcast_rank
    list_struct = struct(*fields).alias("own")
    broadcast_lists = broadcast(
        related_lists.where(is_broadcast).select("product_id", list_struct)
    )
    long_tail_lists = related_lists.where(~is_broadcast).select("product_id", *fields)
    ids_by_rank = sort_array(collect_list(struct("rank", "product_id"))).product_id
    popular_ids = (
        ranking.where(col("rank") <= _RANKS_PER_BLOCK).agg(ids_by_rank).scalar()
    )

    is_purchase = isnull("depth")
    position = col("at")
    candidate_ids = when(is_purchase, _related_products_with_self()).otherwise(
        F.slice(popular_ids, 1, "depth")
    )
    popularity_score = POPULARITY_SCORE / (position + 1)
    score = when(is_purchase, _smoothed_confidence(get("shared", position))).otherwise(
        popularity_score
    )
    # The arrays are never empty; an outer explode stops Spark from checking that before the shuffle.
    return (
        salted_join(
            customer_products.join(broadcast_lists, "product_id", "anti"),
            long_tail_lists,
            "product_id",
            "left",
        )
        .unionByName(
            customer_products.join(broadcast_lists, "product_id", "semi"),
            allowMissingColumns=True,
        )
        .unionByName(depths, allowMissingColumns=True)
        .transform(in_tasks, n_candidates, "customer_id")
        .join(broadcast_lists, "product_id", "left")
        .withColumns({name: coalesce(name, f"own.{name}") for name in fields})
        .select(
            "customer_id", "depth", "baskets", "shared", candidate_ids.alias("listed")
        )
        .select("*", posexplode_outer("listed").alias("at", "product_id"))
        .select("customer_id", "product_id", _to_fixed_point(score))
    )


def _estimate_broadcast_cutoff_and_candidates(products: DataFrame) -> tuple[int, int]:
    """Return the last rank that fits in the broadcast and the candidate count of all purchases."""
    list_length = size(_related_products_with_self())
    rank_buckets = sorted(
        products.groupBy(floor(8 * log2("rank")))
        .agg(
            F.max("rank").alias("last"),
            F.sum(list_length + _ENTRIES_PER_LIST).alias("entries"),
            F.sum(-col("falling") * list_length).alias("offers"),
        )
        .collect()
    )
    cumulative_entries = accumulate(bucket.entries for bucket in rank_buckets)
    eligible_ranks = (
        bucket.last
        for bucket, total in zip(rank_buckets, cumulative_entries)
        if total <= _BROADCAST_ENTRIES
    )
    return max(eligible_ranks, default=0), sum(bucket.offers for bucket in rank_buckets)


def _generate_heavy_buyer_candidates(
    customer_products: DataFrame,
    depths: DataFrame,
    related_products: DataFrame,
    ranking: DataFrame,
) -> DataFrame:
    """Generate unordered candidates for customers who may have bought most of the catalogue."""
    related_candidates = (
        salted_join(customer_products, related_products, "product_id", "left")
        .select("*", posexplode(_related_products_with_self()).alias("at", "offer"))
        .select(
            "customer_id",
            "offer",
            _to_fixed_point(_smoothed_confidence(get("shared", col("at")))),
        )
    )
    block_starts = sequence(lit(1), "depth", lit(_RANKS_PER_BLOCK))
    block_end = least(col("block") + _RANKS_PER_BLOCK - 1, "depth")
    return (
        depths.withColumn("block", explode(block_starts))
        .repartition("customer_id", "block")
        .select("customer_id", explode(sequence("block", block_end)).alias("rank"))
        .join(broadcast_if_small(ranking), "rank")
        .select(
            "customer_id", "product_id", _to_fixed_point(POPULARITY_SCORE / col("rank"))
        )
        .union(related_candidates)
    )
