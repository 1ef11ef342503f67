"""SimHash fingerprinting and clustering of near-duplicate fingerprints.

Implemented entirely with built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bit_count,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from tillbook.operators.graphs import connected_components
from tillbook.operators.joins import join_aggregate
from tillbook.session import checkpoint
from tillbook.sources.files import stored

FINGERPRINT_BITS = 64

# These two affect performance only, never results: how many unrelated fingerprints may share a
# bucket before longer keys pay off, and roughly how many bucket members are in memory at once.
# Longer keys mean more shuffled rows, and each shuffled row costs about 100 comparisons.
BUCKET_LOAD = 64
TILE_SIZE = 256

# Summing a few hashes within a row is much cheaper than aggregating one row per hash.
_SHINGLES_PER_ROW = 8


def simhash(df: DataFrame, staging_dir: str, shingle_size: int) -> DataFrame:
    """Replace the ``words`` array with a ``fingerprint``; the other columns must be a unique key.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. A shingle is
    ``shingle_size`` consecutive words joined by spaces. A shorter array yields one shingle, and an
    empty array yields none. The result is backed by a table written to ``staging_dir``, which must
    be a new directory.
    """
    keys = df.drop("words").columns
    partials = stored(
        _compute_partial_fingerprints(df, keys, shingle_size), staging_dir
    )
    merged = (
        partials.where("in_parts")
        .groupBy(*keys)
        .agg(bit_or("bits").alias("fingerprint"))
    )
    return merged.union(partials.where(~col("in_parts")).drop("in_parts"))


def hamming_distance(a: Column, b: Column) -> Column:
    """Return the number of bits in which two fingerprints differ."""
    return bit_count(a.bitwiseXOR(b))


def covering_masks(
    max_distance: int, n_values: int, unit_bits: int, collision_prob: float
) -> list[int]:
    """Return bit masks such that values differing in at most ``max_distance`` units match on one.

    Units of ``unit_bits`` bits are assigned round-robin to ``max_distance + k`` blocks, and each
    combination of ``k`` blocks forms a mask. ``k`` increases until few of ``n_values`` unrelated
    values collide under a mask, given the probability ``collision_prob`` of colliding in one unit.
    """
    n_units = FINGERPRINT_BITS // unit_bits
    if not 0 <= max_distance < n_units:
        raise ValueError(f"the distance must be from 0 to {n_units - 1} bits")
    for k in range(1, n_units - max_distance + 1):
        if (
            n_values * collision_prob ** (n_units * k / (max_distance + k))
            <= BUCKET_LOAD
        ):
            break
    blocks = [0] * (max_distance + k)
    for bit in range(FINGERPRINT_BITS):
        blocks[bit // unit_bits % len(blocks)] |= 1 << bit
    return [to_signed_long(sum(mask_blocks)) for mask_blocks in combinations(blocks, k)]


def to_signed_long(mask: int) -> int:
    """Reinterpret an unsigned 64-bit mask as a signed ``long``."""
    return int.from_bytes(mask.to_bytes(8), signed=True)


@dataclass(frozen=True)
class NeighbourSearchSpec:
    """A similarity predicate (``near``) and the bucketing scheme used to find neighbours.

    The ``position`` values of two neighbours must be equal under at least one of the ``masks``.
    """

    near: Callable[[Column, Column], Column]
    masks: Sequence[int]
    position: Callable[[Column], Column] = lambda fingerprint: fingerprint

    def buckets(self, fingerprints: DataFrame) -> DataFrame:
        """Assign distinct fingerprints to buckets so that neighbours share at least one.

        Returns (bucket, fingerprint), omitting fingerprints with no neighbour. The semi join stops
        at a fingerprint's first match, so a dense cluster does not explode into pairs.
        """
        masks = array(*(lit(mask).cast("long") for mask in self.masks))
        entries = fingerprints.select("fingerprint", explode(masks).alias("mask"))
        left = col("own.fingerprint")
        right = col("other.fingerprint")
        left_bucket = self.position(left).bitwiseAND(col("own.mask"))
        right_bucket = self.position(right).bitwiseAND(col("other.mask"))
        join_condition = (
            (left_bucket == right_bucket) & (left != right) & self.near(left, right)
        )
        # Aliasing instead of renaming columns lets both sides reuse the same shuffle.
        matched = entries.alias("own").join(
            entries.alias("other"), join_condition, "left_semi"
        )
        return matched.select(left_bucket.alias("bucket"), "fingerprint")

    def groups(
        self,
        members: DataFrame,
        verify: Callable[[DataFrame], DataFrame] = lambda pairs: pairs,
    ) -> DataFrame:
        """Cluster checkpointed ``members`` (bucket, node, fingerprint) into (node, group).

        Two nodes share an edge if they are in the same bucket, satisfy ``near`` and pass
        ``verify``, which filters pairs (a, b). A group is a connected component, labelled with its
        smallest node.

        The first pass checks one neighbour per member, which connects most of a dense cluster. The
        second checks all remaining cross-group neighbours, so the result equals using every edge.
        """
        initial_pairs = checkpoint(self._first_partners(members))
        members = checkpoint(
            _merge_linked_groups(
                members.withColumn("group", col("node")), verify(initial_pairs)
            )
        )
        groups = members.select("node", "group").distinct()
        remaining_pairs = self._pairs_apart(members).join(
            initial_pairs, ["a", "b"], "left_anti"
        )
        group_edges = checkpoint(
            verify(remaining_pairs).select("group_a", "group_b").toDF("a", "b")
        )
        return (
            groups
            if group_edges.isEmpty()
            else _merge_linked_groups(groups, group_edges)
        )

    def _first_partners(self, members: DataFrame) -> DataFrame:
        """Pair each member with the smallest neighbour in its tile (sub-bucket), as (a, b)."""
        tile_counts = members.groupBy("bucket").agg(
            ceil(count("*") / TILE_SIZE).alias("tiles")
        )
        tiles = (
            join_aggregate(members, tile_counts, "bucket")
            .withColumn("number", pmod(xxhash64("bucket", "node"), col("tiles")))
            .repartition("bucket", "number")
            .groupBy("bucket", "number")
            .agg(collect_list(struct("node", "fingerprint")).alias("tile"))
        )

        def pair_with_neighbour(member: Column) -> Column:
            def is_neighbour(other: Column) -> Column:
                return self.near(member.fingerprint, other.fingerprint) & (
                    other.node != member.node
                )

            neighbour = array_min(F.filter("tile", is_neighbour).node)
            return struct(
                least(member.node, neighbour).alias("a"),
                greatest(member.node, neighbour).alias("b"),
            )

        pairs = tiles.select(inline(transform("tile", pair_with_neighbour)))
        return pairs.where(col("a") < col("b")).distinct()

    def _pairs_apart(self, members: DataFrame) -> DataFrame:
        """Return neighbour pairs (a, b, group_a, group_b) that share a bucket but not a group.

        The left side of the join excludes each bucket's largest group, so that group is never
        compared with itself.
        """
        group_sizes = members.groupBy("bucket", "group").count()
        largest_groups = group_sizes.groupBy("bucket").agg(
            F.max(struct("count", "group")).alias("largest")
        )
        member = struct("node", "group", "fingerprint")
        smaller_group_members = (
            join_aggregate(members, largest_groups, "bucket")
            .where(col("group") != col("largest.group"))
            .select("bucket", member.alias("own"))
            .hint("rebalance")
        )
        left, right = col("own"), col("other")
        a = least(left, right)
        b = greatest(left, right)
        return (
            smaller_group_members.join(
                members.select("bucket", member.alias("other")), "bucket"
            )
            .where(
                (left.group != right.group)
                & self.near(left.fingerprint, right.fingerprint)
            )
            .select(a.node, b.node, a.group, b.group)
            .toDF("a", "b", "group_a", "group_b")
            .distinct()
        )


def _merge_linked_groups(df: DataFrame, links: DataFrame) -> DataFrame:
    """Relabel each row's ``group`` with the smallest group connected to it by ``links`` (a, b)."""
    components = connected_components(links).select(
        col("node").alias("group"), "component"
    )
    joined = df.join(components, "group", "left")
    return joined.withColumn("group", coalesce("component", "group")).drop("component")


def _compute_partial_fingerprints(
    df: DataFrame, keys: Sequence[str], shingle_size: int
) -> DataFrame:
    """Return (keys, bits, in_parts), with each fingerprint in one, two or four disjoint bit sets.

    Per-bit votes are packed into eight 64-bit sums, one lane per bit (SWAR). A row with many
    shingles needs wider and therefore fewer lanes, so it is counted in multiple parts.
    """
    n_words, n = size("words"), col("n")
    n_shingles = greatest(n_words - shingle_size + 1, least(n_words, lit(1)))

    def select_by_lane_width(value_fn: Callable[[int], int | list[int]]) -> Column:
        narrow, medium, wide = (lit(value_fn(width)) for width in (8, 16, 32))
        return when(n < 2**7, narrow).when(n < 2**15, medium).otherwise(wide)

    def hash_shingle(start: Column) -> Column:
        words = [get("words", start + offset) for offset in range(shingle_size)]
        shingle = concat_ws(" ", *words) if shingle_size > 1 else words[0]
        return when(start < n, xxhash64(shingle)).otherwise(0)

    def sum_votes(bit: int) -> Column:
        votes_sql = " + ".join(
            f"(({hash_col} >>> (part + {bit})) & ones)" for hash_col in hash_cols
        )
        return F.sum(expr(votes_sql)).alias(f"votes{bit}")

    lane_cols = {
        "ones": select_by_lane_width(
            lambda width: sum(1 << bit for bit in range(0, FINGERPRINT_BITS, width))
        ),
        "carry_bit": select_by_lane_width(lambda width: width - 2),
    }
    hash_cols = {
        f"hash{offset}": hash_shingle(col("at") + offset)
        for offset in range(_SHINGLES_PER_ROW)
    }
    # Bias each lane so that its carry bit is set only by a strict majority of votes.
    bias_sql = "((1 << carry_bit) - 1 - n div 2) * ones"
    majority_sql = " | ".join(
        f"((((votes{bit} + {bias_sql}) >> carry_bit) & ones) << (part + {bit}))"
        for bit in range(8)
    )
    return (
        df.withColumn("n", n_shingles)
        .withColumn("at", explode(sequence(lit(0), n, lit(_SHINGLES_PER_ROW))))
        .withColumns(hash_cols | lane_cols)
        .withColumn(
            "part",
            explode(select_by_lane_width(lambda width: list(range(0, width, 8)))),
        )
        .groupBy(*keys, "n", "part")
        .agg(*map(sum_votes, range(8)))
        .withColumns(lane_cols)
        .select(*keys, expr(majority_sql).alias("bits"), (n >= 2**7).alias("in_parts"))
    )
