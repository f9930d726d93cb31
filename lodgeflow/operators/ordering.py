"""Ordered work within very large groups, without funnelling a group into one task.

``row_number().over(partitionBy(g).orderBy(o))`` sends a whole group to one
task.  When one group may hold a large share of all rows -- or when the
"group" is the whole table, as for fresh identity values -- the helpers here
cut the leading order column into ranges: the ordered step runs within each
(group, range), many small tasks, and carries over from earlier ranges through
a per-(group, range) aggregate that is tiny next to the data.

* ``position_in_group`` -- row numbers;
* ``running_sums``      -- sums over earlier rows;
* ``previous_in_group`` -- the previous row's value, or the last non-NULL one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def position_in_group(df: DataFrame, group_cols: list[str], order_cols: list[str] | str,
                      out_col: str, range_width: int = 1 << 16) -> DataFrame:
    """Add ``out_col``: the 1-based position of each row in its group.

    Rows are ordered by ``order_cols``; the first must be integral.  Rows are
    numbered within (group, range of ``range_width`` leading values) and offset
    by the number of rows in earlier ranges, from one count per range.  Choose
    the width so that a range fits one task.
    """
    order = [order_cols] if isinstance(order_cols, str) else list(order_cols)
    ranged = df.withColumn("_range", F.floor(F.col(order[0]) / F.lit(range_width)))
    keys = [*group_cols, "_range"]
    earlier = Window.partitionBy(*group_cols).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = (ranged.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
              .select(*keys, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")))
    return (ranged.withColumn("_local", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
            .join(before, keys)
            .withColumn(out_col, (F.col("_before") + F.col("_local")).cast("bigint"))
            .drop("_range", "_local", "_before"))


def running_sums(df: DataFrame, group_cols: list[str], order_cols: list[str] | str, sums: dict[str, str],
                 range_width: int = 1 << 10, include_current: bool = False,
                 by_value: bool = False) -> DataFrame:
    """Add, per row, sums of columns over the earlier rows of its group.

    ``sums`` maps output name to input column.  Rows are ordered by
    ``order_cols``; the first must be integral.  Without ``include_current``
    only strictly earlier rows count; rows equal in every order column are
    ordered arbitrarily among themselves, so give a total order -- or pass
    ``by_value`` to count only rows with a smaller first order value.  As in
    ``position_in_group``, the order is cut into ranges: sums inside a
    (group, range) come from a window over that small partition, the totals of
    earlier ranges from a tiny per-range aggregate.
    """
    order = [order_cols] if isinstance(order_cols, str) else list(order_cols)
    with_range = df.withColumn("_range", F.floor(F.col(order[0]) / F.lit(range_width)))
    frame_end = Window.currentRow if include_current else -1
    if by_value:
        local = Window.partitionBy(*group_cols, "_range").orderBy(order[0]).rangeBetween(
            Window.unboundedPreceding, frame_end)
    else:
        local = Window.partitionBy(*group_cols, "_range").orderBy(*order).rowsBetween(
            Window.unboundedPreceding, frame_end)
    for out, col in sums.items():
        with_range = with_range.withColumn(f"_local_{out}", F.coalesce(F.sum(col).over(local), F.lit(0)))
    per_range = with_range.groupBy(*group_cols, "_range").agg(
        *[F.sum(col).alias(f"_range_{out}") for out, col in sums.items()])
    earlier = Window.partitionBy(*group_cols).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select(*group_cols, "_range", *[
        F.coalesce(F.sum(f"_range_{out}").over(earlier), F.lit(0)).alias(f"_offset_{out}") for out in sums])
    joined = with_range.join(offsets, group_cols + ["_range"], "left")
    for out in sums:
        joined = joined.withColumn(out, F.col(f"_offset_{out}") + F.col(f"_local_{out}"))
    return joined.drop("_range", *[f"_local_{o}" for o in sums], *[f"_offset_{o}" for o in sums])


def previous_in_group(df: DataFrame, group_cols: list[str], order_cols: list[str] | str, value_col: str,
                      out_col: str, range_width: int = 1 << 16, ignore_nulls: bool = False) -> DataFrame:
    """Add ``out_col``: ``value_col`` of the previous row of the group (NULL for the first).

    With ``ignore_nulls`` it is the value of the nearest earlier row whose
    value is not NULL, an as-of lookup.  The lookup runs within (group, range)
    partitions; a row with nothing earlier in its range takes the last value
    of the nearest earlier range, found from a per-(group, range) ``max_by``
    aggregate and a window over ranges.
    """
    order = [order_cols] if isinstance(order_cols, str) else list(order_cols)
    key = F.struct(*[F.col(c) for c in order])
    with_range = df.withColumn("_range", F.floor(F.col(order[0]) / F.lit(range_width)))
    local_w = Window.partitionBy(*group_cols, "_range").orderBy(*order)
    ranges_w = Window.partitionBy(*group_cols).orderBy("_range")
    if ignore_nulls:
        local = (with_range
                 .withColumn("_prev_local", F.last(value_col, ignorenulls=True)
                             .over(local_w.rowsBetween(Window.unboundedPreceding, -1)))
                 .withColumn("_first_local", F.col("_prev_local").isNull()))
        marks = (with_range.filter(F.col(value_col).isNotNull()).groupBy(*group_cols, "_range")
                 .agg(F.max_by(F.col(value_col), key).alias("_mark")))
        # every range of the group, so one without values still finds earlier ones
        frame = with_range.select(*group_cols, "_range").distinct().join(marks, group_cols + ["_range"], "left")
        carried = frame.withColumn("_prev_tail", F.last("_mark", ignorenulls=True)
                                   .over(ranges_w.rowsBetween(Window.unboundedPreceding, -1)))
    else:
        local = (with_range.withColumn("_prev_local", F.lag(value_col).over(local_w))
                 .withColumn("_first_local", F.row_number().over(local_w) == 1))
        marks = with_range.groupBy(*group_cols, "_range").agg(F.max_by(F.col(value_col), key).alias("_mark"))
        carried = marks.withColumn("_prev_tail", F.lag("_mark").over(ranges_w))
    # small groups have about as many ranges as rows, too many to broadcast; the window has already sorted for a merge
    carried = carried.select(*group_cols, "_range", "_prev_tail").hint("merge")
    return (local.join(carried, group_cols + ["_range"], "left")
            .withColumn(out_col, F.when(F.col("_first_local"), F.col("_prev_tail")).otherwise(F.col("_prev_local")))
            .drop("_range", "_prev_local", "_first_local", "_prev_tail"))
