"""Customer analytics: segmentation, RFM scoring, cohort retention and entity resolution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    first,
    floor,
    left,
    length,
    lit,
    lower,
    overlay,
    pmod,
    right,
    sequence,
    unix_date,
    xxhash64,
)

from tillbook.functions.aggregates import sum_or_zero
from tillbook.functions.dates import month_index, month_start
from tillbook.functions.money import AMOUNT_TYPE, coalesce_zero, total_or_zero
from tillbook.functions.predicates import all_not_null
from tillbook.functions.text import strip_accents, remove_whitespace
from tillbook.operators.graphs import connected_components
from tillbook.operators.joins import join_aggregate, having_id_in, mark_presence
from tillbook.operators.lines import compute_party_totals, compute_sale_amounts
from tillbook.operators.ordered import exact_quantiles
from tillbook.operators.rewards import CASHBACK, RewardRule
from tillbook.session import checkpoint

AGE_BAND_YEARS = 10
SCORE_LEVELS = 5


def build_buyer_profiles(sale_items: DataFrame, sale_headers: DataFrame) -> DataFrame:
    """Compute recency, frequency and spend per customer from dated sales that have line items."""
    dated_headers = sale_headers.where(all_not_null("sale_date"))
    return compute_party_totals(sale_items, dated_headers, "customer_id").select(
        "customer_id",
        "last_sale_date",
        "n_sales",
        coalesce_zero("total").alias("total_spent"),
    )


def aggregate_spend_by_segment(
    customers: DataFrame,
    special_customers: DataFrame,
    sale_items: DataFrame,
    sale_headers: DataFrame,
) -> DataFrame:
    """Aggregate customers, buyers, sales and spend by sex, age band and loyalty membership."""
    age = col("age").cast("bigint")
    return (
        customers.withColumnRenamed("id", "customer_id")
        .transform(mark_presence, special_customers, "customer_id", "is_member")
        .join(
            compute_party_totals(sale_items, sale_headers, "customer_id"),
            "customer_id",
            "left",
        )
        .groupBy(
            "sex", (age - pmod(age, AGE_BAND_YEARS)).alias("age_band"), "is_member"
        )
        .agg(
            count("*").alias("n_customers"),
            count("n_sales").alias("n_buyers"),
            sum_or_zero("n_sales").alias("n_sales"),
            total_or_zero("total").alias("total_spent"),
        )
    )


def compute_rfm_scores(
    customers: DataFrame, sale_items: DataFrame, sale_headers: DataFrame
) -> DataFrame:
    """Score each buyer from 1 to 5 by their recency, frequency and spend quintiles.

    Instead of ranking every buyer three times, this computes the four exact quintile cutoffs of
    each measure; a score is one plus the number of cutoffs below the buyer's value.
    """
    buyers = checkpoint(
        having_id_in(
            build_buyer_profiles(sale_items, sale_headers), "customer_id", customers
        )
    )
    measures = {
        "recency_score": unix_date("last_sale_date").cast(AMOUNT_TYPE),
        "frequency_score": col("n_sales").cast(AMOUNT_TYPE),
        "spend_score": col("total_spent"),
    }
    value_counts = (
        buyers.withColumns(measures)
        .unpivot([], list(measures), "score", "value")
        .groupBy("score", "value")
        .agg(count("*").alias("n"))
    )
    # Safe to collect: four cutoffs for each of three measures, regardless of the number of buyers.
    cutoffs = exact_quantiles(value_counts, ["score"], "value", SCORE_LEVELS).collect()

    def compute_score(name: str) -> Column:
        above_cutoffs = [
            measures[name] > cutoff.value for cutoff in cutoffs if cutoff.score == name
        ]
        return sum((is_above.cast("int") for is_above in above_cutoffs), lit(1))

    return buyers.withColumns({name: compute_score(name) for name in measures})


def cohort_retention(sale_items: DataFrame, sale_headers: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first-purchase month.

    Both windows have one row per month in each partition, so the date range bounds their size.
    """
    active_months = (
        compute_sale_amounts(
            sale_items, sale_headers.where(all_not_null("customer_id", "sale_date"))
        )
        .groupBy("customer_id", month_start("sale_date").alias("month"))
        .agg(total_or_zero("amount").alias("revenue"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    )
    months_since = month_index("month") - month_index("cohort")
    cohort_size = first("n_active").over(
        Window.partitionBy("cohort").orderBy("months_since")
    )
    return (
        active_months.groupBy("cohort", months_since.alias("months_since"))
        .agg(count("*").alias("n_active"), total_or_zero("revenue").alias("revenue"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("n_active") / col("cohort_size"))
        .select(
            "cohort", "months_since", "n_active", "cohort_size", "retention", "revenue"
        )
    )


def resolve_person_ids(customers: DataFrame) -> DataFrame:
    """Map every ``customer_id`` to a ``person_id``, the smallest id among its matching records.

    Records match if they have the same sex and birth date and their names are within edit
    distance 1, ignoring case, accents and whitespace. Matching is transitive.
    """
    match_cols = ["sex", "birth_date", "name"]
    records = checkpoint(
        customers.where(all_not_null("birth_date"))
        .withColumn("name", lower(remove_whitespace(strip_accents("name"))))
        .where(col("name") != "")
        .select("id", *match_cols)
    )
    name_variants = checkpoint(
        records.groupBy(match_cols).agg(F.min("id").alias("node"))
    )
    edges = _build_fuzzy_match_edges(_filter_match_candidates(name_variants))
    resolved_variants = name_variants.join(
        connected_components(edges), "node", "left"
    ).select(*match_cols, coalesce("component", "node").alias("person_id"))
    id_mapping = records.join(resolved_variants, match_cols).select("id", "person_id")
    return (
        customers.select("id")
        .join(id_mapping, "id", "left")
        .select(
            col("id").alias("customer_id"),
            coalesce("person_id", "id").alias("person_id"),
        )
    )


def merge_duplicates(
    customers: DataFrame,
    sale_items: DataFrame,
    sale_headers: DataFrame,
    rule: RewardRule = CASHBACK,
) -> DataFrame:
    """Map each customer to a person and flag those who qualify for cashback only after merging."""
    id_mapping = checkpoint(resolve_person_ids(customers))
    spent = coalesce_zero("total")
    person_totals = (
        id_mapping.join(
            compute_party_totals(sale_items, sale_headers, "customer_id"),
            "customer_id",
            "left",
        )
        .groupBy("person_id")
        .agg(
            count("*").alias("n_records"),
            total_or_zero(spent).alias("person_spent"),
            (rule.is_due(F.sum(spent)) & ~rule.is_due(F.max(spent))).alias(
                "newly_eligible"
            ),
        )
    )
    return join_aggregate(id_mapping, person_totals, "person_id").select(
        "customer_id", *person_totals.columns
    )


def _filter_match_candidates(name_variants: DataFrame) -> DataFrame:
    """Drop the name variants that cannot be one edit from any other, which is most of them.

    A single edit leaves the first or last half of the shorter name intact, so the halves serve as
    blocking keys. A name may be the shorter or longer of a pair, so it emits keys for both lengths.
    """
    blocking_keys = [
        xxhash64(
            "sex",
            "birth_date",
            shorter_len,
            substring_fn("name", floor(shorter_len / 2)),
        )
        for shorter_len in (length("name"), length("name") - 1)
        for substring_fn in (left, right)
    ]
    node_keys = name_variants.select(
        "node", explode(array(*blocking_keys)).alias("half")
    )
    shared_keys = node_keys.groupBy("half").count().where(col("count") > 1)
    return name_variants.join(
        join_aggregate(node_keys, shared_keys, "half"), "node", "left_semi"
    )


def _build_fuzzy_match_edges(name_variants: DataFrame) -> DataFrame:
    """Build edges (a, b) that connect name variants at edit distance 1.

    Pairwise comparison is avoided because a placeholder birth date would make it quadratic. Each
    name instead emits the patterns formed by substituting or inserting one wildcard, and two names
    share a pattern if and only if they are one edit apart. The wildcard is a space, since
    normalized names contain none.
    """
    # Names sharing a pattern differ in one character, so alphabet size bounds each partition.
    pattern_window = Window.partitionBy("pattern", "birth_date", "sex")
    return (
        name_variants.withColumn("at", explode(sequence(lit(0), length("name"))))
        .withColumn("covers", explode(array(lit(0), lit(1))))
        .where(col("at") + col("covers") <= length("name"))
        .withColumn("pattern", overlay("name", lit(" "), col("at") + 1, "covers"))
        .select(F.min("node").over(pattern_window).alias("a"), col("node").alias("b"))
        .where(col("a") != col("b"))
    )
