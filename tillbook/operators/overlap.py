"""Find the pairs of items that share many groups, such as products that share baskets.

Pair generation is quadratic in group size, so one wholesale order or one heavy buyer would
dominate the job. Only small groups are therefore expanded in full, which yields a bounded number
of pairs per row. Large groups use prefix filtering (Chaudhuri, Ganti and Kaushik, "A primitive
operator for similarity joins in data cleaning", 2006): an item that must share t groups with a
partner can skip its t - 1 largest and still co-occur with every such partner in another group.
The skipped groups are then checked for the candidate pairs only. The result is exact.

Pairs are not shuffled individually. For each item, a group emits a list of its more frequent
partners, and the lists are partitioned by item and counted. This limits skew, as the most frequent
items get the shortest lists.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tillbook.operators.joins import (
    join_aggregate,
    broadcast_if_small,
    in_tasks,
    salted_join,
)
from tillbook.operators.ordered import OrderedGroups
from tillbook.session import checkpoint

# Groups up to this size are fully expanded into pairs, at most half this many per input row.
SMALL_GROUP_THRESHOLD = 256

MinOverlapFn = Callable[[Column, Column], Column]


def find_overlapping_pairs(
    memberships: DataFrame,
    min_overlap_fn: MinOverlapFn,
    min_groups: int,
    small_group: int = SMALL_GROUP_THRESHOLD,
) -> DataFrame:
    """Return (a, b, shared, n_a, n_b) for the item pairs a < b that meet the minimum overlap.

    ``memberships`` holds (group, item) rows, duplicates allowed, and ``n`` is an item's group
    count. Items in fewer than ``min_groups`` are excluded. ``min_overlap_fn(n_a, n_b)`` is how many
    groups a pair must share; it must be symmetric and non-decreasing in both arguments.
    """
    n_rows = memberships.count()
    deduped = checkpoint(in_tasks(memberships, n_rows, "group", "item").distinct())
    is_large = col("size") > small_group
    # Keep one row per large group, and reduce small groups to a count per size.
    group_sizes = checkpoint(
        _sizes(deduped)
        .groupBy(when(is_large, col("group")).alias("group"), "size")
        .count()
    )
    large_groups = group_sizes.where(is_large).drop("count")
    deduped = deduped.join(broadcast_if_small(large_groups), "group", "left")

    n_groups, n_large = count("*"), count("size")
    item_stats = checkpoint(
        deduped.groupBy("item")
        .agg(
            n_groups.alias("n"),
            least(n_large, min_overlap_fn(n_groups, lit(min_groups)) - 1).alias(
                "sat_out"
            ),
            (min_overlap_fn(n_groups, n_groups) - n_large).alias("must_meet"),
        )
        .where(col("n") >= min_groups)
        .withColumn("reach", _max_partner_group_count(col("n"), min_overlap_fn, n_rows))
    )
    small_group_rows = salted_join(
        deduped.where(col("size").isNull()), item_stats, "item"
    )
    partner_lists = _small_group_partner_lists(
        in_tasks(small_group_rows, n_rows, "group")
    )
    n_pairs = _count_total_pairs(group_sizes.where(~is_large), col("count"))
    min_overlap = min_overlap_fn(col("n_a"), col("n_b"))
    if large_groups.isEmpty():
        return _filter_by_min_overlap(
            _count_cooccurrences(partner_lists, n_pairs, item_stats),
            col("seen"),
            min_overlap,
        )

    large_group_rows = _rank_groups_by_size(
        salted_join(deduped.where(col("size").isNotNull()), item_stats, "item")
    )
    is_skipped = col("rank") <= col("sat_out")
    partner_lists = partner_lists.union(
        _large_group_partner_lists(large_group_rows.where(~is_skipped), small_group)
    )
    n_pairs += _count_total_pairs(_sizes(large_group_rows.where(~is_skipped)), lit(1))
    # All items rank their groups in the same order, so a pair's uncounted shared groups are all
    # among those skipped by a single one of its items. That makes seen + sat_out an upper bound.
    is_candidate = col("seen") + col("sat_out") >= min_overlap
    candidates = checkpoint(
        _count_cooccurrences(partner_lists, n_pairs, item_stats).where(is_candidate)
    )
    pair_counts = candidates.join(
        _count_skipped_overlaps(candidates, large_group_rows, is_skipped),
        ["a", "b"],
        "left",
    )
    return _filter_by_min_overlap(
        pair_counts, col("seen") + coalesce("unseen", lit(0)), min_overlap
    )


def _max_partner_group_count(
    n_groups: Column, min_overlap_fn: MinOverlapFn, upper_bound: int
) -> Column:
    """Binary search for the largest partner group count whose minimum overlap is <= ``n_groups``."""

    def try_step(acc: Column, step: Column) -> Column:
        return when(
            min_overlap_fn(n_groups, acc + step) <= n_groups, acc + step
        ).otherwise(acc)

    steps = lit([2**bit for bit in range(upper_bound.bit_length(), -1, -1)])
    return aggregate(steps, lit(0).cast("bigint"), try_step)


def _sizes(memberships: DataFrame) -> DataFrame:
    return memberships.groupBy("group").agg(count("*").alias("size"))


def _count_total_pairs(group_sizes: DataFrame, n_groups: Column) -> int:
    return (
        group_sizes.agg(F.sum(n_groups * col("size") * (col("size") - 1))).first()[0]
        or 0
    ) // 2


def _filter_by_min_overlap(
    pairs: DataFrame, overlap: Column, min_overlap: Column
) -> DataFrame:
    return pairs.where(overlap >= min_overlap).select(
        "a", "b", overlap.alias("shared"), "n_a", "n_b"
    )


def _rank_groups_by_size(memberships: DataFrame) -> DataFrame:
    """Add a ``rank`` column that numbers each item's groups by descending size."""
    by_size = OrderedGroups.of(
        memberships.withColumn("falling", -col("size")), ["item"], ["falling", "group"]
    )
    return checkpoint(by_size.row_number("rank").rows)


def _collect_members() -> Column:
    member = struct("n", "item", "must_meet", "reach")
    return sort_array(collect_list(member)).alias("members")


def _small_group_partner_lists(memberships: DataFrame) -> DataFrame:
    """Build the partner lists for small groups."""
    groups = memberships.groupBy("group").agg(_collect_members())
    return _build_partner_lists(
        groups, lambda _member, index: F.slice("members", index + 2, size("members"))
    )


def _large_group_partner_lists(memberships: DataFrame, tile_size: int) -> DataFrame:
    """Build the partner lists for large groups, tiled so that no task holds an entire group."""
    tile_counts = memberships.groupBy("group").agg(
        ceil(count("*") / tile_size).alias("n_tiles")
    )
    tile = pmod(xxhash64("item"), col("n_tiles")).alias("tile")
    tiles = (
        join_aggregate(memberships, tile_counts, "group")
        .groupBy("group", "n_tiles", tile)
        .agg(_collect_members())
    )
    left_tiles = tiles.withColumn("host", explode(sequence(lit(0), col("n_tiles") - 1)))
    right_tiles = tiles.select(
        "group", col("tile").alias("host"), col("members").alias("others")
    )
    tile_pairs = left_tiles.join(right_tiles, ["group", "host"])
    return _build_partner_lists(
        tile_pairs, lambda member, _index: F.filter("others", lambda x: x > member)
    )


def _build_partner_lists(
    groups: DataFrame, successors_fn: Callable[[Column, Column], Column]
) -> DataFrame:
    """Return (item, must_meet, partners), keeping the successors with at most ``reach`` groups."""

    def build_entry(member: Column, index: Column) -> Column:
        eligible_partners = F.filter(
            successors_fn(member, index), lambda other: other.n <= member.reach
        )
        return struct(
            member.item.alias("item"),
            member.must_meet.alias("must_meet"),
            eligible_partners.item.alias("partners"),
        )

    return groups.select(inline(transform("members", build_entry))).where(
        size("partners") > 0
    )


def _count_cooccurrences(
    partner_lists: DataFrame, n_pairs: int, item_stats: DataFrame
) -> DataFrame:
    """Return (a, b, n_a, n_b, sat_out, seen) for the pairs that co-occur often enough to qualify.

    ``must_meet`` is the minimum number of co-occurrences that an item needs with a more frequent
    partner, even if they share all of the item's large groups.
    """
    pair_counts = (
        in_tasks(partner_lists, n_pairs, "item")
        .select("item", "must_meet", explode("partners").alias("partner"))
        .groupBy("item", "must_meet", "partner")
        .agg(count("*").alias("seen"))
        .where(col("seen") >= col("must_meet"))
    )
    item_lookup = broadcast_if_small(
        item_stats.select("item", struct("item", "n", "sat_out"))
    )
    a = least("own", "other")
    b = greatest("own", "other")
    return (
        pair_counts.join(item_lookup.toDF("item", "own"), "item")
        .join(item_lookup.toDF("partner", "other"), "partner")
        .select(a.item, b.item, a.n, b.n, greatest(a.sat_out, b.sat_out), "seen")
        .toDF("a", "b", "n_a", "n_b", "sat_out", "seen")
    )


def _count_skipped_overlaps(
    candidates: DataFrame, large_group_rows: DataFrame, is_skipped: Column
) -> DataFrame:
    """For each candidate pair, count the shared groups that either item skipped."""
    both_directions = array(
        struct(col("a").alias("item"), col("b").alias("partner")),
        struct(col("b").alias("item"), col("a").alias("partner")),
    )
    partners = large_group_rows.select("group", col("item").alias("partner"))
    return (
        candidates.select("a", "b", inline(both_directions))
        .join(large_group_rows.where(is_skipped).select("item", "group"), "item")
        .join(partners, ["group", "partner"])
        .groupBy("a", "b")
        .agg(count_distinct("group").alias("unseen"))
    )
