"""Window building blocks that stay balanced when one key holds a large share of rows.

A plain ``Window.partitionBy(key)`` puts every row of a key in one task. The
helpers here deal rows to tasks by ranges of the key and the window's order, so a
large key spreads over as many tasks as its size calls for, whatever its values
look like. Each task works out its part of the window; one total per key
and range gives the part its offset. The result equals the plain window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fintally.session import reliable_checkpoint


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Keep one row per key: the one with the greatest ``order_col``.

    Rows tied on ``order_col`` must be exact copies (the tables promise this),
    so which copy survives does not matter. One shuffle on the keys; the
    filter on ``row_number() == 1`` lets Spark trim each group before the sort.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc())
    return (df.withColumn("_rank", F.row_number().over(w))
            .filter(F.col("_rank") == 1)
            .drop("_rank"))


def in_ranges(df: DataFrame, by: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """``df`` with ``_range``: the number of the contiguous range of (``by``, ``order``) that holds a row.

    Ranges have about equal row counts. The result is checkpointed, because range
    borders are drawn anew whenever the rows are dealt again.
    """
    dealt = df.repartitionByRange(*by, *order)
    return reliable_checkpoint(dealt.withColumn("_range", F.spark_partition_id()))


def _with_offsets(ranged: DataFrame, by: Sequence[str], total: Column, inside: Column) -> DataFrame:
    """``ranged`` with ``_local``, the window's value in the row's range, and ``_before``, the total of earlier ranges."""
    parts = [*by, "_range"]
    before = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy(*parts).agg(total.alias("_total"))
               .select(*[F.col(p).alias(f"_of_{p}") for p in parts], F.sum("_total").over(before).alias("_before")))
    return (ranged.withColumn("_local", inside)
            .join(offsets, on=[F.col(p).eqNullSafe(F.col(f"_of_{p}")) for p in parts]))


def running_sum(df: DataFrame, by: Sequence[str], order: Sequence[Column], value: Column, out: str) -> DataFrame:
    """``df`` with ``out``: the sum of ``value`` per ``by`` in ``order`` up to and including each row.

    ``order`` must be a total order within each group. The sum is null only while every value so far is.
    """
    ranged = in_ranges(df.withColumn("_value", value), by, order)
    inside = Window.partitionBy(*by, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = _with_offsets(ranged, by, F.sum("_value"), F.sum("_value").over(inside))
    total = F.when(F.col("_local").isNotNull() | F.col("_before").isNotNull(),
                   F.coalesce("_local", F.lit(0)) + F.coalesce("_before", F.lit(0)))
    return summed.select(*df.columns, total.alias(out))


def row_numbers(df: DataFrame, by: Sequence[str], order: Sequence[Column], out: str) -> DataFrame:
    """``df`` with ``out``: ``row_number()`` per ``by`` in ``order``, as a long.

    Rows that tie in ``order`` get different numbers in no particular order.
    """
    ranged = in_ranges(df, by, order)
    inside = Window.partitionBy(*by, "_range").orderBy(*order)
    numbered = _with_offsets(ranged, by, F.count(F.lit(1)), F.row_number().over(inside))
    return numbered.select(*df.columns, (F.col("_local") + F.coalesce("_before", F.lit(0))).alias(out))


def exact_median(df: DataFrame, by: Sequence[str], value: str, rows: str) -> DataFrame:
    """``by, median, rows``: the middle of the decimals ``value``, or the mean of the two middle ones.

    ``df`` has one row for each different value of a group, which stands for as many equal ones as column ``rows`` says.
    A large group is spread over many tasks.
    """
    upto = running_sum(df.select(*by, value, rows), by, [F.col(value)], F.col(rows), "_upto")
    upto = upto.withColumnRenamed(rows, "_rows")
    sizes = df.groupBy(*by).agg(F.sum(rows).alias("rows"))

    def holds(place: str) -> Column:
        return F.expr(f"_upto - _rows < {place} AND {place} <= _upto").cast("int")

    middle = upto.join(sizes, list(by)).withColumn("_halves", holds("(rows + 1) div 2") + holds("rows div 2 + 1")).filter("_halves > 0")
    half = F.col(value) * F.lit("0.5").cast("decimal(2,1)") * F.col("_halves").cast("decimal(1,0)")
    return middle.groupBy(*by, "rows").agg(F.sum(half).alias("median")).select(*by, "median", "rows")
