"""SimHash near-duplicate detection, using a segment-popcount embedding to find candidates.

Each fingerprint is split into 32 two-bit segments and embedded as the vector of their popcounts.
Flipping one bit changes one coordinate by one, so the Manhattan distance between two embeddings is
a lower bound on the Hamming distance between their fingerprints.

The range join on the embeddings uses several grids of unit cells, each over a subset of the axes.
Points within distance d differ on at most d axes, and the grids are chosen so that at least one
excludes all of those axes, placing both points in the same cell. This avoids probing the million
neighbouring cells that a single grid over all axes would require. Candidate pairs that share a
cell and pass the Manhattan distance filter are verified by exact Hamming distance.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    bit_count,
    coalesce,
    col,
    shiftleft,
    shiftrightunsigned,
    split,
    translate,
)

from tillbook.llm.corpus import (
    deduplicate_documents,
    document_key,
    unique_column_name,
    whole_text,
)
from tillbook.llm.fingerprints import (
    NeighbourSearchSpec,
    covering_masks,
    hamming_distance,
    simhash,
)
from tillbook.operators.joins import join_aggregate, broadcast_if_small
from tillbook.session import checkpoint
from tillbook.sources.files import scratch_folder

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
_SEGMENT_BITS = 2
_SEGMENT_LOW_BIT_MASK = 0x5555_5555_5555_5555
# Probability that two random segments have the same popcount: (1/4)² + (1/2)² + (1/4)².
_EQUAL_COUNT_PROBABILITY = 3 / 8


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Cluster near-duplicate documents, returning (doc_id, fingerprint, component_id) per row.

    The fingerprint is the SimHash of the XXH64 hashes of all shingles of ``shingle_words`` words,
    with A-Z lowercased. A shorter text forms a single shingle. A text that is null or has no words
    gets fingerprint 0, which is matched like any other.

    Documents match if their Hamming distance is at most ``max_distance``, and ``component_id`` is
    the smallest id in the connected component. Rows with a null id are matched too; a component
    containing only such rows has a null id. Duplicate input rows are preserved in the result.
    """
    distinct_docs = deduplicate_documents(docs)
    groups = _with_group_representative(distinct_docs, shingle_words, max_distance)
    if distinct_docs is not docs:
        groups = docs.select(document_key().alias("document")).join(groups, "document")
    component_id = col("first.doc_id").alias("component_id")
    return groups.select("document.doc_id", "fingerprint", component_id)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per :func:`near_duplicate_groups` component.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by a hash of the
    text. Among rows with the same id and text, an arbitrary one is kept.
    """
    docs, key_col = deduplicate_documents(docs), unique_column_name(docs, "document")
    groups = _with_group_representative(docs, shingle_words, max_distance)
    duplicates = groups.where(col("document") != col("first")).select(
        col("document").alias(key_col)
    )
    keyed_docs = docs.withColumn(key_col, document_key())
    return keyed_docs.join(
        broadcast_if_small(checkpoint(duplicates)), key_col, "left_anti"
    ).drop(key_col)


def segment_counts(fingerprint: Column) -> Column:
    """Replace each two-bit segment with its popcount, encoded in unary as 00, 01 or 11."""
    low = fingerprint.bitwiseAND(_SEGMENT_LOW_BIT_MASK)
    high = shiftrightunsigned(fingerprint, 1).bitwiseAND(_SEGMENT_LOW_BIT_MASK)
    return low.bitwiseOR(high).bitwiseOR(shiftleft(low.bitwiseAND(high), 1))


def manhattan_distance(counts: Column, other_counts: Column) -> Column:
    """Return the Manhattan distance between two :func:`segment_counts` embeddings.

    Because the counts are unary-encoded, this equals the number of differing bits.
    """
    return bit_count(counts.bitwiseXOR(other_counts))


def fingerprint_groups(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Cluster distinct fingerprints, returning (fingerprint, group) for those with a match."""

    def is_match(a: Column, b: Column) -> Column:
        in_range = (
            manhattan_distance(segment_counts(a), segment_counts(b)) <= max_distance
        )
        return in_range & (hamming_distance(a, b) <= max_distance)

    grid_masks = covering_masks(
        max_distance, fingerprints.count(), _SEGMENT_BITS, _EQUAL_COUNT_PROBABILITY
    )
    search = NeighbourSearchSpec(is_match, grid_masks, position=segment_counts)
    buckets = checkpoint(search.buckets(fingerprints)).withColumn(
        "node", col("fingerprint")
    )
    return search.groups(buckets).select(col("node").alias("fingerprint"), "group")


def _with_group_representative(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return (fingerprint, document, first) per row, where ``first`` is the group representative.

    Fingerprints are deduplicated before the neighbour search.
    """
    fingerprints = _compute_fingerprints(docs, shingle_words)
    distinct = checkpoint(
        fingerprints.groupBy("fingerprint").agg(F.min("document").alias("first"))
    )
    groups = fingerprint_groups(distinct.select("fingerprint"), max_distance)
    matched = checkpoint(groups.join(distinct, "fingerprint"))
    group_representatives = matched.groupBy("group").agg(F.min("first").alias("leader"))
    assignments = join_aggregate(matched, group_representatives, "group").select(
        "fingerprint", "leader"
    )
    representatives = distinct.join(assignments, "fingerprint", "left").select(
        "fingerprint", coalesce("leader", "first").alias("first")
    )
    return join_aggregate(fingerprints, representatives, "fingerprint")


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    lowercased = translate(whole_text(), string.ascii_uppercase, string.ascii_lowercase)
    words = array_remove(split(lowercased, _WHITESPACE_PATTERN), "")
    tokenized = docs.select(document_key().alias("document"), words.alias("words"))
    with scratch_folder(docs.sparkSession) as scratch_dir:
        return checkpoint(simhash(tokenized, scratch_dir, shingle_words))
