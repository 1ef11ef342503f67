"""Skew-resistant window calculations over groups of any size.

A window function processes each group in one task, which creates a straggler when one seller or
customer has a large share of the rows, and always when the window is unpartitioned. Here the rows
are first range-partitioned into *slices* of about equal size. Windows then run within each slice,
and a group's *carry*, the state it needs from other slices, is computed from per-slice aggregates.

Rows ordered by a sequence number need no range partitioning: see :func:`add_running_total`.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    explode,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from tillbook.session import checkpoint

SLICE_ID_COL = "_slice"
SEQS_PER_SLICE = 2**17
_GLOBAL_GROUP_COL = "_whole_table"

# Number of low bits in which ``monotonically_increasing_id`` stores a row's index in its partition.
_POSITION_BITS = 33


class _WindowCalculation(NamedTuple):
    """The expressions that compute a window column across slices.

    ``summary`` aggregates a group's rows within one slice. ``carry`` derives the state this slice
    needs from the group's other summaries, and ``result`` combines that state with a window
    function over the slice.
    """

    summary: Column
    carry: Callable[[Column], Column]
    result: Callable[[Column], Column]


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``by`` and ordered by ``order``, ascending with nulls first.

    ``order`` must be unique within a group. Methods are chainable, so several calculations share
    one range partitioning; :attr:`rows` returns the resulting DataFrame.
    """

    sliced: DataFrame
    by: tuple[str, ...]
    order: tuple[str, ...]
    one_slice_per_task: bool = False

    @classmethod
    def of(
        cls, rows: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
    ) -> OrderedGroups:
        """Range-partition the rows. If ``group_by`` is empty, the whole table is one group."""
        if not group_by:
            rows = rows.withColumn(_GLOBAL_GROUP_COL, lit(True))
            group_by = [_GLOBAL_GROUP_COL]
        return cls(
            range_partition(rows, [*group_by, *order_by]),
            tuple(group_by),
            tuple(order_by),
        )

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with the calculated columns and without the internal ones."""
        return self.sliced.drop(SLICE_ID_COL, _GLOBAL_GROUP_COL)

    def where(self, condition: Column) -> OrderedGroups:
        """Filter the rows used by subsequent calculations."""
        return replace(self, sliced=self.sliced.where(condition))

    def running_sum(self, name: str, value: Column) -> OrderedGroups:
        """Add the group's sum of a non-null value up to and including each row."""
        return self.sums(running={name: value}, whole={})

    def row_number(self, name: str) -> OrderedGroups:
        """Add the 1-based row number within each group."""
        return self.running_sum(name, lit(1))

    def group_sum(self, name: str, value: Column) -> OrderedGroups:
        """Add the sum of a non-null value over each row's whole group."""
        return self.sums(running={}, whole={name: value})

    def sums(
        self, running: Mapping[str, Column], whole: Mapping[str, Column]
    ) -> OrderedGroups:
        """Add several running sums and group totals with a single aggregation and join."""
        start = Window.unboundedPreceding
        end = Window.unboundedFollowing
        across = self._across_slices().rowsBetween
        within = self._within_slice().rowsBetween

        def build_running_sum(value: Column) -> _WindowCalculation:
            return _WindowCalculation(
                F.sum(value),
                lambda summary: F.sum(summary).over(across(start, -1)),
                lambda carry: F.sum(value).over(within(start, 0))
                + coalesce(carry, lit(0)),
            )

        def build_group_sum(value: Column) -> _WindowCalculation:
            spans_slices = count("*").over(across(start, end)) > 1
            return _WindowCalculation(
                F.sum(value),
                lambda summary: when(
                    spans_slices, F.sum(summary).over(across(start, end))
                ),
                lambda carry: coalesce(carry, F.sum(value).over(within(start, end))),
            )

        steps = {name: build_running_sum(value) for name, value in running.items()}
        return self._add(
            steps | {name: build_group_sum(value) for name, value in whole.items()}
        )

    def lag(self, name: str, value: Column) -> OrderedGroups:
        """Add the value from the group's previous row, or null for the first row."""
        return self._neighbour(name, value, F.lag, max_by)

    def lead(self, name: str, value: Column) -> OrderedGroups:
        """Add the value from the group's next row, or null for the last row."""
        return self._neighbour(name, value, F.lead, min_by)

    def _neighbour(
        self,
        name: str,
        value: Column,
        offset_fn: Callable[..., Column],
        boundary_agg: Callable[..., Column],
    ) -> OrderedGroups:
        # Wrap the value in a struct to distinguish a null value from a missing adjacent row.
        wrapped = struct(value.alias("value"))
        step = _WindowCalculation(
            boundary_agg(wrapped, struct(*self.order)),
            lambda summary: offset_fn(summary).over(self._across_slices()),
            lambda carry: coalesce(
                offset_fn(wrapped).over(self._within_slice()), carry
            )["value"],
        )
        return self._add({name: step})

    def _add(self, steps: Mapping[str, _WindowCalculation]) -> OrderedGroups:
        """Add mutually independent columns with one aggregation and one join."""
        keys = [*self.by, SLICE_ID_COL]
        carry_steps = {f"_carry_{name}": step for name, step in steps.items()}
        carries = (
            self.sliced.groupBy(*keys)
            .agg(*(step.summary.alias(name) for name, step in carry_steps.items()))
            .withColumns(
                {name: step.carry(col(name)) for name, step in carry_steps.items()}
            )
            .dropna(how="all", subset=list(carry_steps))
            .withColumnsRenamed({key: f"_for_{key}" for key in keys})
        )
        # Safe to broadcast: only a slice's first and last groups can span other slices, so there
        # are at most two carries per slice regardless of the number of rows and groups.
        join_condition = [col(key).eqNullSafe(col(f"_for_{key}")) for key in keys]
        joined = self._by_slice().join(broadcast(carries), join_condition, "left")
        results = {
            name: step.result(col(f"_carry_{name}")) for name, step in steps.items()
        }
        with_results = joined.withColumns(results).drop(*carries.columns)
        return replace(self, sliced=with_results, one_slice_per_task=True)

    def _by_slice(self) -> DataFrame:
        """Put each slice in its own partition; hash partitioning would spread them unevenly."""
        if self.one_slice_per_task:
            return self.sliced
        num_slices = self.sliced.rdd.getNumPartitions()
        return (
            self.sliced.repartitionById(num_slices, SLICE_ID_COL)
            if num_slices > 1
            else self.sliced
        )

    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.by, SLICE_ID_COL).orderBy(*self.order)

    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.by).orderBy(SLICE_ID_COL)


def add_running_total(
    rows: DataFrame, group_by: str, value: Column, name: str
) -> DataFrame:
    """Add the running total of a non-null value per non-null ``group_by`` key, in ``seq`` order.

    ``seq`` must be unique within a group; nulls sort first. Each slice is a fixed ``seq`` range,
    which bounds its size. No sampling or checkpoint is needed, and the rows are shuffled once.
    """
    slice_id = call_function("div", coalesce("seq", lit(-(2**63))), lit(SEQS_PER_SLICE))
    sliced = rows.withColumn(SLICE_ID_COL, slice_id)
    carry_window = (
        Window.partitionBy(group_by)
        .orderBy(SLICE_ID_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_window = (
        Window.partitionBy(group_by, SLICE_ID_COL)
        .orderBy("seq")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    carries = (
        sliced.groupBy(group_by, SLICE_ID_COL)
        .agg(F.sum(value).alias("_summary"))
        .select(
            group_by, SLICE_ID_COL, F.sum("_summary").over(carry_window).alias("_carry")
        )
        .dropna(subset="_carry")
    )
    running_total = F.sum(value).over(slice_window) + coalesce("_carry", lit(0))
    joined = sliced.repartition(group_by, SLICE_ID_COL).join(
        carries, [group_by, SLICE_ID_COL], "left"
    )
    return joined.select(*rows.columns, running_total.alias(name))


def range_partition(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition the rows and store each row's partition id in ``SLICE_ID_COL``.

    Range bounds are sampled, so the result is checkpointed to ensure that every downstream use
    sees the same slices.
    """
    return checkpoint(
        rows.repartitionByRange(*order_by).withColumn(
            SLICE_ID_COL, spark_partition_id()
        )
    )


def add_row_numbers(
    rows: DataFrame, name: str, order_by: Sequence[str], first: int = 1
) -> DataFrame:
    """Add consecutive global row numbers ordered by ``order_by``, which must be unique.

    Rows are numbered within each slice, and only the slice sizes are collected to compute offsets.
    The result is backed by a checkpoint, so it is cheap to reuse.
    """
    sorted_rows = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    local_index = monotonically_increasing_id() % 2**_POSITION_BITS
    sliced = checkpoint(
        sorted_rows.withColumns({SLICE_ID_COL: spark_partition_id(), name: local_index})
    )
    slice_sizes = dict(sliced.groupBy(SLICE_ID_COL).count().collect())
    preceding_sizes = (
        slice_sizes.get(slice_id, 0) for slice_id in range(max(slice_sizes, default=0))
    )
    offsets = lit(list(accumulate(preceding_sizes, initial=first)))
    return sliced.withColumn(name, col(name) + offsets[col(SLICE_ID_COL)]).drop(
        SLICE_ID_COL
    )


def assign_ids(
    new_rows: DataFrame, existing: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Assign consecutive ids starting after the maximum existing ``id``, or at 1 if none exists."""
    max_id = existing.agg(coalesce(F.max("id"), lit(0))).first()[0]
    return add_row_numbers(new_rows, "id", order_by, first=max_id + 1)


def exact_quantiles(
    counts: DataFrame, group_by: Sequence[str], value_column: str, parts: int
) -> DataFrame:
    """Compute the exact quantiles that split each group into ``parts`` equal parts.

    ``counts`` has one row per group and distinct value, with its frequency ``n``. The result has
    the group columns, ``part`` and the value at ascending rank ceil(N * part / parts) of N values.
    """
    cumulative = (
        OrderedGroups.of(
            counts.select(*group_by, value_column, "n"), group_by, [value_column]
        )
        .sums(running={"reached": col("n")}, whole={"size": col("n")})
        .rows.withColumn("part", explode(sequence(lit(1), lit(parts - 1))))
    )
    scaled_rank = col("part") * col("size")
    preceding_count = col("reached") - col("n")
    is_quantile = (preceding_count * parts < scaled_rank) & (
        scaled_rank <= col("reached") * parts
    )
    return cumulative.where(is_quantile).select(*group_by, "part", value_column)
