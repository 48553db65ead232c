"""Exact ranks, running sums and lag/lead values over groups of any size.

A window sorts each group in one task, which stalls on skewed data, such as a capital city with a
third of the pupils or a log with only ten rules. Groups over a size limit are therefore range
partitioned into slices by their sort column. The window runs per slice, and the contribution of the
other slices is computed from one summary row each. Groups under the limit use a regular window.
"""

import math
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cartilha.operators.joins import broadcast_if_small, join_null_safe

SLICE_ROWS_SETTING = "spark.cartilha.sliceRows"
DEFAULT_SLICE_ROWS = 100_000

_MAX_TASKS = 5_000
_SLICES_PER_TASK = 4


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function decomposed into steps that can be computed per slice."""

    within: Callable[[WindowSpec], Column]
    """Computes the local value from the rows of a single slice."""
    summary: Column
    """The aggregate expression that summarises a slice."""
    across: Callable[[Column, WindowSpec], Column]
    """Computes a slice's carry-over value from the summaries of its group's slices."""
    combine: Callable[[Column, Column], Column]
    """Combines the local value with the carry-over value, which is null in an unsliced group."""


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _add(own: Column, carried: Column) -> Column:
    return F.coalesce(own, F.lit(0)) + F.coalesce(carried, F.lit(0))


def rank() -> SlicedWindowFunction:
    """Rank each row as one plus the number of strictly preceding rows, so ties share a rank."""
    return SlicedWindowFunction(
        within=lambda window: F.rank().over(window).cast("bigint"),
        summary=F.count("*"),
        across=lambda counts, window: F.sum(counts).over(_preceding_frame(window)),
        combine=_add,
    )


def sum_before(value: Column | str) -> SlicedWindowFunction:
    """Sum over the preceding rows. Rows tied with the current row may or may not be included."""
    return SlicedWindowFunction(
        within=lambda window: F.sum(value).over(_preceding_frame(window)),
        summary=F.sum(value),
        across=lambda sums, window: F.sum(sums).over(_preceding_frame(window)),
        combine=_add,
    )


def group_sum(value: Column | str) -> SlicedWindowFunction:
    """Sum over all rows in the group."""
    return SlicedWindowFunction(
        within=lambda window: F.sum(value).over(_unbounded_frame(window)),
        summary=F.sum(value),
        across=lambda sums, window: F.sum(sums).over(_unbounded_frame(window)),
        combine=lambda own, carried: F.coalesce(carried, own),
    )


def lag(value: str, order_by: str) -> SlicedWindowFunction:
    """Get the previous row's value, or null for the first row. The ordering must have no ties."""
    return _build_offset_function(value, order_by, F.lag, F.max_by)


def lead(value: str, order_by: str) -> SlicedWindowFunction:
    """Get the next row's value, or null for the last row. The ordering must have no ties."""
    return _build_offset_function(value, order_by, F.lead, F.min_by)


def _build_offset_function(
    value: str, order_by: str, offset_fn: Callable, boundary_agg: Callable
) -> SlicedWindowFunction:
    # The struct distinguishes an adjacent row with a null value from no adjacent row in this slice.
    value_struct = F.struct(F.col(value).alias("value"))
    return SlicedWindowFunction(
        within=lambda window: offset_fn(value_struct).over(window),
        summary=boundary_agg(value_struct, order_by),
        across=lambda boundary_values, window: offset_fn(boundary_values).over(window),
        combine=lambda own, carried: F.coalesce(own, carried)["value"],
    )


class OrderedGroups:
    """Skew-aware windows over groups sorted ascending by a non-null numeric or timestamp column.

    The constructor runs Spark jobs to profile the groups: a count per key and, if any group is too
    large, quantiles of the sort column. Each job collects only a few numbers per window task,
    regardless of table size. These statistics only affect load balancing; results are exact for any
    DataFrame passed to ``scan``.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], order_by: str):
        conf = df.sparkSession.conf
        slice_rows = int(conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))
        num_tasks = min(int(conf.get("spark.sql.shuffle.partitions")), _MAX_TASKS)
        self._keys = list(keys)
        self._order_by = order_by
        # Adding zero normalises -0.0 to 0.0. Spark sorts them as equal, but Bucketizer does not.
        self._position = F.col(order_by).cast("double") + 0.0

        skewed_sizes = _find_skewed_groups(df, F.xxhash64(*keys), slice_rows, num_tasks)
        self._is_large = F.xxhash64(*keys).isin(list(skewed_sizes))
        self._large_groups = len(skewed_sizes)
        self._cuts: list[float] = []
        if skewed_sizes:
            num_slices = min(
                _SLICES_PER_TASK * num_tasks,
                math.ceil(sum(skewed_sizes.values()) / slice_rows),
            )
            positions_df = df.filter(self._is_large).select(
                self._position.alias("position")
            )
            probabilities = [index / num_slices for index in range(1, num_slices)]
            self._cuts = positions_df.approxQuantile(
                "position", probabilities, 0.25 / num_slices
            )

    def scan(self, df: DataFrame, /, **window_fns: SlicedWindowFunction) -> DataFrame:
        """Add one column per window function to the profiled DataFrame or one derived from it."""
        if self._cuts:
            sliced_df = self._slice(df)
            slice_keys = [*self._keys, "_slice"]
            with_carry_df = join_null_safe(
                sliced_df, self._carried(sliced_df, window_fns), slice_keys, "left"
            )
            window = Window.partitionBy(*slice_keys, "_salt").orderBy(self._order_by)
        else:
            with_carry_df = df.withColumns(
                {f"_carried_{name}": F.lit(None) for name in window_fns}
            )
            window = Window.partitionBy(*self._keys).orderBy(self._order_by)
        result_columns = [
            fn.combine(fn.within(window), F.col(f"_carried_{name}")).alias(name)
            for name, fn in window_fns.items()
        ]
        return with_carry_df.select(*df.columns, *result_columns)

    def _slice(self, df: DataFrame) -> DataFrame:
        # A value that spans several quantile boundaries gets its own slice. Its rows are all tied,
        # so they need no relative ordering and can be salted by their input partition.
        hot_values = [
            boundary for boundary, count in Counter(self._cuts).items() if count > 1
        ]
        hot_upper_bounds = [math.nextafter(value, math.inf) for value in hot_values]
        splits = sorted({-math.inf, *self._cuts, *hot_upper_bounds, math.inf})
        bucketizer = Bucketizer(
            splits=splits,
            inputCol="_position",
            outputCol="_bucket",
            handleInvalid="keep",
        )
        is_hot_value = self._is_large & self._position.isin(hot_values)
        return bucketizer.transform(df.withColumn("_position", self._position)).select(
            *df.columns,
            F.when(self._is_large, F.col("_bucket").cast("int"))
            .otherwise(-1)
            .alias("_slice"),
            F.when(is_hot_value, F.spark_partition_id()).otherwise(0).alias("_salt"),
        )

    def _carried(
        self, sliced_df: DataFrame, window_fns: dict[str, SlicedWindowFunction]
    ) -> DataFrame:
        summary_df = (
            sliced_df.filter(self._is_large)
            .groupBy(*self._keys, "_slice")
            .agg(
                *[
                    fn.summary.alias(f"_summary_{name}")
                    for name, fn in window_fns.items()
                ]
            )
        )
        slice_window = Window.partitionBy(*self._keys).orderBy("_slice")
        carry_columns = [
            fn.across(F.col(f"_summary_{name}"), slice_window).alias(f"_carried_{name}")
            for name, fn in window_fns.items()
        ]
        max_rows = self._large_groups * (len(self._cuts) + 1)
        return broadcast_if_small(
            summary_df.select(*self._keys, "_slice", *carry_columns), max_rows
        )


def _find_skewed_groups(
    df: DataFrame, group_key: Column, slice_rows: int, num_tasks: int
) -> dict[int, int]:
    """Return row counts for groups larger than both one slice and the average load per task."""
    counts_df = df.groupBy(group_key).count().filter(F.col("count") > slice_rows)
    largest_sizes = dict(counts_df.orderBy(F.desc("count")).take(num_tasks))
    skew_threshold = sum(largest_sizes.values()) / (num_tasks + 1)
    return {key: size for key, size in largest_sizes.items() if size > skew_threshold}
