"""Ordered operators that need a running state along a row order.

A fill-down over a long ordered table would put every row into one window
partition. Instead rows are cut into fixed-width ranges of the order key:
each range fills down on its own (its own window partition), and the value
carried into a range comes from the last filled value of the ranges before
it, computed on a table of one row per range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def fill_down(df: DataFrame, order_col: str, value_col: str, out_col: str,
              partition_cols: tuple[str, ...] = (), range_width: int = 100_000) -> DataFrame:
    """Add ``out_col`` = the last non-NULL ``value_col`` at or before each row in
    ``order_col`` order (per ``partition_cols``), NULL before the first one.

    ``order_col`` must be an integer position (a sheet line, a sequence
    number); rows are grouped into ranges of ``range_width`` positions.
    """
    keys = list(partition_cols)
    bucketed = df.withColumn("_range", F.floor(F.col(order_col) / F.lit(range_width)))
    within = (Window.partitionBy(*keys, "_range").orderBy(order_col)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    bucketed = bucketed.withColumn("_local", F.last(value_col, ignorenulls=True).over(within))
    # one row per range: its last filled value, then the value carried in from
    # the nearest earlier range that has one (a window over the small range table)
    last_filled = F.max_by(value_col, F.when(F.col(value_col).isNotNull(), F.col(order_col)))
    per_range = bucketed.groupBy(*keys, "_range").agg(last_filled.alias("_end"))
    before = (Window.partitionBy(*keys).orderBy("_range")
              .rowsBetween(Window.unboundedPreceding, -1))
    per_range = per_range.select(*keys, "_range", F.last("_end", ignorenulls=True).over(before).alias("_carry"))
    out = bucketed.join(per_range, [*keys, "_range"], "left")
    return out.withColumn(out_col, F.coalesce("_local", "_carry")).drop("_range", "_local", "_carry")
