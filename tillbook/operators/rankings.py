"""Best and worst sellers among products, descriptions and employees.

Ties are always broken by ascending id or description, so that reports are deterministic regardless
of partitioning.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    desc,
    lit,
    min_by,
    month,
    row_number,
    struct,
    try_divide,
    when,
)

from tillbook.functions.aggregates import leader
from tillbook.functions.dates import month_start
from tillbook.functions.money import total, total_or_zero
from tillbook.functions.predicates import all_not_null
from tillbook.functions.text import fold_case_and_accents
from tillbook.operators.joins import (
    join_aggregate,
    broadcast_if_small,
    in_tasks,
    salted_join,
)
from tillbook.operators.lines import compute_sale_amounts, join_sale_headers
from tillbook.operators.ordered import OrderedGroups
from tillbook.operators.totals import (
    build_name_lookup,
    aggregate_by_product,
    units_and_revenue_aggs,
)
from tillbook.operators.trends import aggregate_by_product_month
from tillbook.session import checkpoint

# Labels for the three sections of the statistics report.
BEST_LABEL = "Mais vendido"
WORST_LABEL = "Menos vendido"
SELLER_LABEL = "vendedor"


class SalesStatistics(NamedTuple):
    """The sections of the statistics report.

    ``best`` and ``worst`` hold (label, month, id, name, units, revenue) for one product, aggregated
    by month number across years. ``top_seller`` holds (id, name, units) for the employee who sold
    the most units of the best-selling product.
    """

    best: DataFrame
    worst: DataFrame
    top_seller: DataFrame

    def as_one_table(self) -> DataFrame:
        """Union the three sections, with ``label`` identifying each."""
        top_seller = self.top_seller.withColumn("label", lit(SELLER_LABEL))
        return self.best.unionByName(self.worst).unionByName(
            top_seller, allowMissingColumns=True
        )


def best_product_by_units(sale_items: DataFrame, k: int = 1) -> DataFrame:
    """Return the ``k`` products with the most units sold."""
    return _units_per_product(sale_items).orderBy(desc("units"), "product_id").limit(k)


def worst_product_by_units(sale_items: DataFrame, k: int = 1) -> DataFrame:
    """Return the ``k`` products with the fewest units among those with sale lines, nulls first."""
    return _units_per_product(sale_items).orderBy("units", "product_id").limit(k)


def best_and_worst_by_units(sale_items: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` and bottom ``k`` products by units sold, ranked within each side."""
    best = best_product_by_units(sale_items, k).withColumn("side", lit("best"))
    worst = worst_product_by_units(sale_items, k).withColumn("side", lit("worst"))
    best_units_desc = when(col("side") == "best", col("units")).desc()
    side_window = Window.partitionBy("side").orderBy(
        best_units_desc, "units", "product_id"
    )
    rank = row_number().over(side_window).alias("place")
    return best.union(worst).select("side", rank, "product_id", "units")


def sales_statistics(
    sale_items: DataFrame,
    sale_headers: DataFrame,
    products: DataFrame,
    employees: DataFrame,
) -> SalesStatistics:
    """Compute monthly totals for the best and worst products, and the best product's top seller."""
    best = best_product_by_units(sale_items).withColumn("label", lit(BEST_LABEL))
    worst = worst_product_by_units(sale_items).withColumn("label", lit(WORST_LABEL))
    selected_products = broadcast(best.unionByName(worst).select("label", "product_id"))
    sales_totals = checkpoint(
        join_sale_headers(
            sale_items.join(selected_products, "product_id"), sale_headers
        )
        .groupBy("label", "product_id", month("sale_date").alias("month"), "seller_id")
        .agg(*units_and_revenue_aggs())
    )

    def aggregate_by_month(label: str) -> DataFrame:
        return (
            sales_totals.where(col("label") == label)
            .groupBy("label", "month", col("product_id").alias("id"))
            .agg(F.sum("units").alias("units"), total("revenue").alias("revenue"))
            .join(build_name_lookup(products, "id"), "id")
            .select("label", "month", "id", "name", "units", "revenue")
        )

    seller_units = (
        sales_totals.where(col("label") == BEST_LABEL)
        .groupBy(col("seller_id").alias("id"))
        .agg(F.sum("units").alias("units"))
    )
    ranked_sellers = (
        build_name_lookup(employees, "id")
        .join(seller_units, "id")
        .orderBy(desc("units"), "id")
    )
    return SalesStatistics(
        aggregate_by_month(BEST_LABEL),
        aggregate_by_month(WORST_LABEL),
        ranked_sellers.limit(1),
    )


def most_sold_by_count(
    products: DataFrame, sale_items: DataFrame, k: int = 1
) -> DataFrame:
    """Return the ``k`` products that appear in the most sales, excluding unsold products."""
    sale_counts = _sales_per_product(products, sale_items, "inner")
    return _join_descriptions(
        sale_counts.orderBy(desc("n_sales"), "product_id").limit(k), products
    )


def least_sold_by_count(
    products: DataFrame, sale_items: DataFrame, k: int = 1
) -> DataFrame:
    """Return the ``k`` products that appear in the fewest sales; unsold products count as 0."""
    sale_counts = _sales_per_product(products, sale_items, "left")
    return _join_descriptions(
        sale_counts.orderBy("n_sales", "product_id").limit(k), products
    )


def top_description_by_count(
    products: DataFrame, sale_items: DataFrame, k: int = 1, normalize: bool = False
) -> DataFrame:
    """Return the ``k`` descriptions with the most sale lines, summed over products that share one.

    If ``normalize``, matching ignores case and accents, and the lowest id's spelling is reported.
    """
    counts = sale_items.groupBy(col("product_id").alias("id")).agg(
        count("*").alias("n_sales")
    )
    return _top_descriptions(products.join(counts, "id"), k, normalize)


def top_description_by_id_match(
    products: DataFrame, sale_headers: DataFrame, k: int = 1, normalize: bool = False
) -> DataFrame:
    """Return the ``k`` descriptions with the most products whose id matches a sale id.

    This is the legacy best-seller metric. It does not reflect actual sales, and exists only for
    comparison with :func:`top_description_by_count`.
    """
    matched = products.join(sale_headers.select("id"), "id", "left_semi")
    return _top_descriptions(matched.withColumn("n_sales", lit(1)), k, normalize)


def description_counts_folded(products: DataFrame, sale_items: DataFrame) -> DataFrame:
    """Count products and sale lines per description, ignoring case and accents."""
    counts = sale_items.groupBy(col("product_id").alias("id")).agg(
        count("*").alias("n_sales")
    )
    return (
        products.select("id", "description")
        .join(counts, "id", "left")
        .fillna({"n_sales": 0})
        .withColumn("folded", fold_case_and_accents("description"))
        .groupBy("folded")
        .agg(
            F.min("id").alias("first_product_id"),
            min_by("description", "id").alias("description"),
            count("*").alias("n_products"),
            F.sum("n_sales").alias("n_sales"),
        )
        .drop("folded")
    )


def monthly_best_products(
    sale_items: DataFrame, sale_headers: DataFrame, products: DataFrame, k: int
) -> DataFrame:
    """Return the top ``k`` products by units sold for each product type and calendar month."""
    product_lookup = products.select(col("id").alias("product_id"), "type", "name")
    rank_window = Window.partitionBy("month", "type").orderBy(
        desc("units"), "product_id"
    )
    # Filtering on the row number lets each task keep only its local top k before the shuffle.
    return (
        aggregate_by_product_month(sale_items, sale_headers)
        .join(product_lookup, "product_id")
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= k)
        .select("month", "type", "place", "product_id", "name", "units", "revenue")
    )


def top_seller_per_product(
    sale_items: DataFrame, sale_headers: DataFrame, employees: DataFrame
) -> DataFrame:
    """Return each product's top-selling employee by units, and its number of distinct sellers.

    There are nearly as many (product, seller) pairs as lines, so the partition count scales with
    the line count, and names are joined for the top sellers only.
    """
    n_lines = sale_items.count()
    sales = sale_headers.select(col("id").alias("sale_id"), "seller_id")
    seller_lookup = build_name_lookup(employees, "seller_id")
    seller_struct = struct("seller_id", "units")
    top_sellers = (
        salted_join(
            sale_items.select("sale_id", "product_id", "quantity"), sales, "sale_id"
        )
        .transform(in_tasks, n_lines, "product_id", "seller_id")
        .groupBy("product_id", "seller_id")
        .agg(F.sum("quantity").alias("units"))
        .join(broadcast_if_small(seller_lookup.select("seller_id")), "seller_id")
        .transform(in_tasks, n_lines, "product_id")
        .groupBy("product_id")
        .agg(
            leader(seller_struct, col("units"), tie_break="seller_id").alias("top"),
            count("*").alias("n_sellers"),
        )
        .select("product_id", "top.*", "n_sellers")
    )
    seller_names = seller_lookup.groupBy("seller_id").agg(F.min("name").alias("name"))
    return join_aggregate(top_sellers, seller_names, "seller_id").select(
        "product_id", "seller_id", "name", "units", "n_sellers"
    )


def seller_monthly_ranking(
    sale_items: DataFrame, sale_headers: DataFrame, employees: DataFrame
) -> DataFrame:
    """Rank employees by monthly revenue (ties share a rank) and add their share of the total."""
    seller_totals = checkpoint(
        compute_sale_amounts(
            sale_items, sale_headers.where(all_not_null("sale_date", "seller_id"))
        )
        .groupBy(month_start("sale_date").alias("month"), "seller_id")
        .agg(count("*").alias("n_sales"), total_or_zero("amount").alias("revenue"))
        .join(employees.select(col("id").alias("seller_id")), "seller_id")
    )
    tie_groups = seller_totals.groupBy("month", "revenue").agg(
        count("*").alias("tied"), F.sum("revenue").alias("tied_revenue")
    )
    ranks = (
        OrderedGroups.of(
            tie_groups.withColumn("falling", -col("revenue")), ["month"], ["falling"]
        )
        .sums(
            running={"reached": col("tied")},
            whole={"month_revenue": col("tied_revenue")},
        )
        .rows.select(
            "month",
            "revenue",
            (col("reached") - col("tied") + 1).alias("place"),
            try_divide(col("revenue").cast("double"), "month_revenue").alias("share"),
        )
    )
    return seller_totals.join(ranks, ["month", "revenue"]).select(
        "month", "seller_id", "n_sales", "revenue", "place", "share"
    )


def _units_per_product(sale_items: DataFrame) -> DataFrame:
    return aggregate_by_product(sale_items).select("product_id", "units")


def _sales_per_product(
    products: DataFrame, sale_items: DataFrame, how: str
) -> DataFrame:
    counts = aggregate_by_product(sale_items).select("product_id", "n_sales")
    product_ids = products.select(col("id").alias("product_id"))
    return product_ids.join(counts, "product_id", how).fillna({"n_sales": 0})


def _join_descriptions(top_k: DataFrame, products: DataFrame) -> DataFrame:
    """Join descriptions to the ``k`` selected rows only, to avoid shuffling long strings."""
    descriptions = products.select(col("id").alias("product_id"), "description")
    return descriptions.join(top_k, "product_id")


def _top_descriptions(product_counts: DataFrame, k: int, normalize: bool) -> DataFrame:
    n_sales = F.sum("n_sales").alias("n_sales")
    counts = product_counts.groupBy("description").agg(n_sales, F.min("id").alias("id"))
    if normalize:
        canonical_description = min_by("description", "id").alias("description")
        normalized = counts.withColumn("folded", fold_case_and_accents("description"))
        counts = normalized.groupBy("folded").agg(canonical_description, n_sales)
    return (
        counts.select("description", "n_sales")
        .orderBy(desc("n_sales"), asc_nulls_last("description"))
        .limit(k)
    )
