"""Market basket analysis. A basket is the set of products in one sale."""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    array_join,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    explode,
    greatest,
    lit,
    posexplode,
    size,
    sort_array,
)

from tillbook.functions.predicates import all_not_null
from tillbook.operators.graphs import connected_components, page_rank
from tillbook.operators.joins import join_aggregate, broadcast_if_small
from tillbook.operators.lines import join_sale_headers
from tillbook.operators.overlap import find_overlapping_pairs
from tillbook.session import checkpoint


def count_product_pairs(sale_items: DataFrame, min_baskets: int) -> DataFrame:
    """Return (a, b, shared, n_a, n_b) for products a < b sharing ``min_baskets`` or more."""
    baskets = _select_group_items(sale_items, "sale_id")
    return find_overlapping_pairs(
        baskets, lambda n_a, n_b: lit(min_baskets), min_baskets
    )


def compute_association_rules(sale_items: DataFrame, min_baskets: int = 5) -> DataFrame:
    """Compute confidence and lift for product pairs sharing at least ``min_baskets`` baskets."""
    n_baskets = sale_items.agg(count_distinct("sale_id")).scalar()
    confidence_a = col("shared") / col("n_a")
    return count_product_pairs(sale_items, min_baskets).select(
        col("a").alias("product_a"),
        col("b").alias("product_b"),
        col("shared").alias("n_together"),
        "n_a",
        "n_b",
        confidence_a.alias("confidence_a"),
        (col("shared") / col("n_b")).alias("confidence_b"),
        (confidence_a * n_baskets / col("n_b")).alias("lift"),
    )


def group_product_families(
    sale_items: DataFrame, min_baskets: int = 3, min_share: Fraction = Fraction(1, 5)
) -> DataFrame:
    """Group products into the connected components of the co-purchase graph.

    Two products have an edge if they share at least ``min_baskets`` baskets, and those make up at
    least ``min_share`` of each product's baskets.
    """

    def min_overlap(n_a: Column, n_b: Column) -> Column:
        return greatest(lit(min_baskets), _ceil_fraction(greatest(n_a, n_b), min_share))

    baskets = _select_group_items(sale_items, "sale_id")
    edges = checkpoint(
        find_overlapping_pairs(baskets, min_overlap, min_baskets).select("a", "b")
    )
    degrees = (
        edges.select(explode(array("a", "b")).alias("node")).groupBy("node").count()
    )
    return (
        baskets.select(col("item").alias("node"))
        .distinct()
        .join(connected_components(edges), "node", "left")
        .join(degrees, "node", "left")
        .select(
            col("node").alias("product_id"),
            coalesce("component", "node").alias("family_id"),
            coalesce("size", lit(1)).alias("family_size"),
            coalesce("count", lit(0)).alias("n_links"),
        )
    )


def compute_product_pagerank(
    sale_items: DataFrame,
    min_baskets: int = 2,
    n_iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Compute product PageRank over edges weighted by shared baskets (``min_baskets`` or more)."""
    edges = count_product_pairs(sale_items, min_baskets).withColumnRenamed(
        "shared", "weight"
    )
    return page_rank(edges, n_iterations, damping).withColumnRenamed(
        "node", "product_id"
    )


def find_similar_products(
    sale_items: DataFrame,
    sale_headers: DataFrame,
    min_buyers: int = 5,
    min_similarity: Fraction = Fraction(3, 10),
) -> DataFrame:
    """Return product pairs whose buyer sets have Jaccard similarity >= ``min_similarity``."""

    def min_overlap(n_a: Column, n_b: Column) -> Column:
        # The first bound is the Jaccard threshold, solved for the overlap. The second is implied
        # by it, and gives a per-item bound that holds regardless of the other item in the pair.
        return greatest(
            _ceil_fraction(n_a + n_b, min_similarity / (1 + min_similarity)),
            _ceil_fraction(greatest(n_a, n_b), min_similarity),
        )

    purchases = join_sale_headers(
        sale_items, sale_headers.where(all_not_null("customer_id"))
    )
    buyer_products = checkpoint(_select_group_items(purchases, "customer_id"))
    return find_overlapping_pairs(buyer_products, min_overlap, min_buyers).select(
        col("a").alias("product_a"),
        col("b").alias("product_b"),
        col("shared").alias("n_shared"),
        (col("shared") / (col("n_a") + col("n_b") - col("shared"))).alias("similarity"),
    )


def find_frequent_itemsets(
    sale_items: DataFrame,
    min_baskets: int = 10,
    min_share: Fraction = Fraction(1, 1000),
) -> DataFrame:
    """Return all itemsets of two or more products that meet the absolute and relative support.

    Itemsets grow by one product per iteration. A suffix row records that ``n`` baskets contain the
    itemset ``prefix`` followed by the products in ``rest``. Identical rows are merged, and those of
    infrequent itemsets are pruned. Array length is bounded by the number of frequent products,
    which is at most the mean lines per sale divided by ``min_share``, regardless of data volume.
    """
    baskets = _select_group_items(sale_items, "sale_id")
    min_support = max(
        min_baskets, math.ceil(baskets.select("group").distinct().count() * min_share)
    )
    frequent_products = checkpoint(
        baskets.groupBy("item").count().where(col("count") >= min_support)
    )
    suffixes = (
        baskets.join(broadcast_if_small(frequent_products), "item", "left_semi")
        .groupBy("group")
        .agg(sort_array(collect_set("item")).alias("rest"))
        .select(
            array().cast("array<bigint>").alias("prefix"), "rest", lit(1).alias("n")
        )
    )
    itemset_levels: list[DataFrame] = []
    while not (itemset_levels and itemset_levels[-1].isEmpty()):
        suffixes = checkpoint(_extend_prefixes(suffixes))
        itemset_levels.append(
            checkpoint(
                suffixes.withColumn("last", explode("rest"))
                .groupBy("prefix", "last")
                .agg(F.sum("n").alias("n_sales"))
                .where(col("n_sales") >= min_support)
            )
        )
        extensions = (
            itemset_levels[-1]
            .groupBy("prefix")
            .agg(collect_list("last").alias("viable"))
        )
        suffixes = join_aggregate(suffixes, extensions, "prefix").select(
            "prefix", array_intersect("rest", "viable").alias("rest"), "n"
        )
    itemset = array_append("prefix", col("last"))
    return reduce(DataFrame.unionByName, itemset_levels).select(
        array_join(itemset.cast("array<string>"), ",").alias("product_ids"),
        size(itemset).alias("set_size"),
        "n_sales",
    )


def _extend_prefixes(suffixes: DataFrame) -> DataFrame:
    """Extend ``prefix`` by each product in ``rest``, keeping later products as the new ``rest``."""
    return (
        suffixes.select("*", posexplode("rest").alias("at", "item"))
        .where(col("at") + 1 < size("rest"))
        .groupBy(
            array_append("prefix", col("item")).alias("prefix"),
            F.slice("rest", col("at") + 2, size("rest")).alias("rest"),
        )
        .agg(F.sum("n").alias("n"))
    )


def _select_group_items(lines: DataFrame, group_col: str) -> DataFrame:
    return lines.select(col(group_col).alias("group"), col("product_id").alias("item"))


def _ceil_fraction(count: Column, share: Fraction) -> Column:
    """Return ``ceil(count * share)`` in integer arithmetic, so pairs at the threshold are kept."""
    scaled = count.cast("bigint") * share.numerator + (share.denominator - 1)
    return call_function("div", scaled, lit(share.denominator))
