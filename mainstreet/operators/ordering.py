"""Window functions for groups that are too large for one task.

A standard window sends a whole group, such as a state, to a single task. This module uses a bounded
sample of the sort keys to range-partition rows into slices. Windows run within each slice, and the
few groups that span a boundary get aggregates from the other slices through a small broadcast join.

The sample only affects load balancing: results do not depend on it.
"""

from bisect import bisect_right
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    floor,
    get,
    last,
    lead,
    lit,
    lpad,
    max_by,
    min_by,
    pmod,
    rand,
    replace,
    row_number,
    shiftright,
    struct,
    unix_micros,
    when,
)

from mainstreet.runtime import with_pushdown_barrier, is_small, get_shuffle_partitions

SLICES_PER_TASK = 16
MAX_SLICES = 65_536


def order_within_groups(
    rows: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str]
) -> "Ordered":
    """Return window operations over ``rows`` in ascending ``order`` per non-null ``group_cols``.

    Keys may be strings, integers, booleans or timestamps; group keys must not be null. Unless the
    input is small, its keys are scanned twice before one shuffle, so materialize costly input first.
    """
    return (Ordered if is_small(rows) else _SlicedOrdered)(rows, group_cols, order)


class Ordered:
    """Operations on ordered groups using standard windows. Create with ``order_within_groups``."""

    def __init__(
        self, rows: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str]
    ):
        self._rows = rows
        self._window = Window.partitionBy(*group_cols).orderBy(*order)

    def number(self, output_col: str, start: int = 0) -> DataFrame:
        """Add a consecutive row number within each group."""
        return self._rows.withColumn(output_col, self._row_number(start))

    def fill_down(self, *col_names: str) -> DataFrame:
        """Forward-fill nulls in the given columns with the last non-null value."""
        return self._rows.withColumns(
            {col_name: self._filled(col_name) for col_name in col_names}
        )

    def lag(self, value: Column, output_col: str) -> DataFrame:
        """Add the previous row's ``value``, which must not be null."""
        return self.with_neighbours("_number", value, output_col, "_after").drop(
            "_number", "_after"
        )

    def with_neighbours(
        self, row_number_col: str, value: Column, lag_col: str, lead_col: str
    ) -> DataFrame:
        """Add a 1-based row number and the lag and lead of ``value``, which must not be null."""
        neighbours = {
            lag_col: F.lag(value).over(self._window),
            lead_col: lead(value).over(self._window),
        }
        return self.number(row_number_col, 1).withColumns(neighbours)

    def rank(
        self, rank_col: str, peer_count_col: str, salt_by: Sequence[str]
    ) -> DataFrame:
        """Add a 1-based rank, shared by ties, and the number of rows with the same sort key.

        ``salt_by`` lists the columns used to salt hot keys; they should vary within a key.
        """
        rank = F.rank().over(self._window).cast("bigint")
        return self._rows.withColumns({rank_col: rank, peer_count_col: self._peers()})

    def _row_number(self, start: int) -> Column:
        return row_number().over(self._window).cast("bigint") + (start - 1)

    def _filled(self, col_name: str) -> Column:
        running_window = self._window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return last(col_name, ignorenulls=True).over(running_window)

    def _peers(self) -> Column:
        return count("*").over(
            self._window.rangeBetween(Window.currentRow, Window.currentRow)
        )


class _SlicedOrdered(Ordered):
    """Range-partitioned ``Ordered`` that combines per-slice windows with cross-slice aggregates."""

    def __init__(
        self, rows: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str]
    ):
        keyed_rows = rows.withColumn(
            "_group", _encode_sort_key(rows, group_cols)
        ).withColumn("_key", concat("_group", _encode_sort_key(rows, order)))
        num_slices = min(
            SLICES_PER_TASK * get_shuffle_partitions(rows.sparkSession), MAX_SLICES
        )
        boundaries = _sample_keys(keyed_rows, num_slices - 1)
        sliced_rows = _assign_slices(keyed_rows, boundaries).drop("_group", "_key")
        super().__init__(sliced_rows, ["_slice", "_task", *group_cols], order)
        self._columns = rows.columns
        self._slice_key = [*group_cols, "_slice"]
        self._place = struct(*order)
        self._tasks = len(boundaries) // SLICES_PER_TASK + 1
        self._slices = Window.partitionBy(*group_cols).orderBy("_slice")

    def number(self, output_col: str, start: int = 0) -> DataFrame:
        rows = self._with_carry(_before=self._rows_before())
        return rows.select(
            *self._columns, _add_slice_offset(self._row_number(start)).alias(output_col)
        )

    def fill_down(self, *col_names: str) -> DataFrame:
        def get_carryover_value(col_name: str) -> Column:
            last_in_slice = max_by(
                col_name, when(col(col_name).isNotNull(), self._place)
            )
            return last(last_in_slice, ignorenulls=True).over(self._earlier_slices())

        rows = self._with_carry(
            **{f"_{col_name}": get_carryover_value(col_name) for col_name in col_names}
        )
        filled = {
            col_name: coalesce(self._filled(col_name), f"_{col_name}")
            for col_name in col_names
        }
        return rows.withColumns(filled).select(*self._columns)

    def with_neighbours(
        self, row_number_col: str, value: Column, lag_col: str, lead_col: str
    ) -> DataFrame:
        prev_slice_last = F.lag(max_by(value, self._place)).over(self._slices)
        next_slice_first = lead(min_by(value, self._place)).over(self._slices)
        return self._with_carry(
            _before=self._rows_before(), _last=prev_slice_last, _next=next_slice_first
        ).select(
            *self._columns,
            _add_slice_offset(self._row_number(1)).alias(row_number_col),
            coalesce(F.lag(value).over(self._window), "_last").alias(lag_col),
            coalesce(lead(value).over(self._window), "_next").alias(lead_col),
        )

    def rank(
        self, rank_col: str, peer_count_col: str, salt_by: Sequence[str]
    ) -> DataFrame:
        # A hot key is sampled as a boundary many times. Tied rows need no relative order, so salt
        # them across the tasks for all of those boundaries.
        salt = pmod(F.hash(*salt_by), col("_ties") + 1)
        return self._with_carry(
            salt, _before=self._rows_before(), _size=count("*")
        ).select(
            *self._columns,
            _add_slice_offset(F.rank().over(self._window)).alias(rank_col),
            when(col("_ties") > 0, col("_size"))
            .otherwise(self._peers())
            .alias(peer_count_col),
        )

    def _with_carry(self, salt: Column | int = 0, **agg_exprs: Column) -> DataFrame:
        """Range-partition the rows and join each slice to its ``agg_exprs`` aggregates.

        Each boundary affects at most three slices of one group, which bounds the broadcast size.
        """
        slice_aggregates = (
            self._rows.filter("_at_cut")
            .groupBy(*self._slice_key)
            .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        )
        partition_id = floor((shiftright("_slice", 1) + salt) / SLICES_PER_TASK).cast(
            "int"
        )
        return (
            self._rows.withColumn("_task", partition_id)
            .repartitionById(self._tasks, "_task")
            .join(broadcast(slice_aggregates), self._slice_key, "left")
        )

    def _rows_before(self) -> Column:
        return F.sum(count("*")).over(self._earlier_slices())

    def _earlier_slices(self) -> WindowSpec:
        return self._slices.rowsBetween(Window.unboundedPreceding, -1)


def nulls_last(col_name: str) -> list[Column]:
    """Return sort keys that order a column with nulls last."""
    return [col(col_name).isNull(), col(col_name)]


def _add_slice_offset(position: Column) -> Column:
    return coalesce("_before", lit(0)) + position


def _encode_sort_key(rows: DataFrame, keys: Sequence[Column | str]) -> Column:
    """Encode the keys as one order-preserving, prefix-free string, with nulls first."""
    parts = []
    for key, (_, dtype) in zip(keys, rows.select(*keys).dtypes, strict=True):
        key = col(key) if isinstance(key, str) else key
        if dtype == "string":
            encoded = concat(replace(key, lit("\0"), lit("\0\1")), lit("\0\0"))
        else:
            numeric_key = (
                unix_micros(key) if dtype == "timestamp" else key.cast("bigint")
            )
            encoded = lpad(F.hex(numeric_key.bitwiseXOR(-(2**63))), 16, "0")
        parts.append(coalesce(concat(lit("1"), encoded), lit("0")))
    return concat(*parts)


def _sample_keys(keyed_rows: DataFrame, sample_size: int) -> list[str]:
    """Uniformly sample up to ``sample_size`` keys in one pass and return them sorted."""
    sample = (
        keyed_rows.select("_key", (rand(0) * sample_size).alias("lot"))
        .groupBy(floor("lot"))
        .agg(min_by("_key", "lot").alias("key"))
    )
    return sorted(row.key for row in sample.collect()) or [""]


def _assign_slices(keyed_rows: DataFrame, boundaries: list[str]) -> DataFrame:
    """Assign each row to a slice by binary search over ``boundaries``.

    Keys in an even ``_slice`` lie between boundaries; keys in an odd one equal ``_ties`` boundaries.
    ``_at_cut`` flags an adjacent boundary in the row's group; otherwise the whole group is in this slice.
    """
    tie_counts = [
        bisect_right(boundaries, boundary) - index
        for index, boundary in enumerate(boundaries)
    ]
    # Scalar subqueries pass the arrays to the tasks without inlining them in the query plan.
    lookup = keyed_rows.sparkSession.createDataFrame(
        pa.table({"cuts": [boundaries], "ties": [tie_counts]})
    )
    boundary_array, tie_count_array = (
        lookup.select(name).scalar() for name in lookup.columns
    )
    key, position = col("_key"), col("_passed")

    rows = keyed_rows.withColumn("_passed", lit(0))
    for bit in reversed(range(len(boundaries).bit_length())):
        next_position = position + (1 << bit)
        is_below_key = get(boundary_array, next_position - 1) < key
        rows = rows.withColumn(
            "_passed", when(is_below_key, next_position).otherwise(position)
        )
    lower_bound = get(boundary_array, position - 1)
    upper_bound = get(boundary_array, position)
    return with_pushdown_barrier(
        rows,
        _slice=2 * position + upper_bound.eqNullSafe(key).cast("int"),
        _ties=when(upper_bound == key, get(tie_count_array, position)).otherwise(0),
        _at_cut=lower_bound.startswith(col("_group"))
        | upper_bound.startswith(col("_group")),
    ).drop("_passed")
