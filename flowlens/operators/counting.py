"""Counting, ranking and previews: grouped counts, top-k and first rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.workspace import materialize


def row_count(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rows per group of ``by`` (one total row when ``by`` is empty), as ``rows``."""
    if not by:
        return df.agg(F.count(F.lit(1)).alias("rows"))
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"))


def value_counts(df: DataFrame, cols: str | Sequence[str], name: str = "n") -> DataFrame:
    """Rows per distinct value (or value combination) of ``cols``.

    A partial and final hash aggregate: each task pre-counts its rows, so a hot value
    costs one row per task in the shuffle, not all of its rows.
    """
    keys = [cols] if isinstance(cols, str) else list(cols)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def rank_categories(counts: DataFrame, col: str, k: int | None = None, count_col: str = "n") -> DataFrame:
    """Order counts by ``count_col`` descending, ties by ``col`` ascending; keep ``k``."""
    ordered = counts.orderBy(F.col(count_col).desc(), F.col(col).asc())
    return ordered.limit(k) if k is not None else ordered


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with ranks 1..k.

    ``orderBy`` + ``limit`` plans as a per-partition top-k merged once
    (TakeOrderedAndProject); the rank is numbered over those k rows only.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, keys: Iterable[str], k: int, order: Sequence[Column],
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group by ``order``, numbered 1..k.

    The ``row_number() <= k`` filter lets Spark insert a partial group limit before
    the shuffle, so a group holding most rows still ships only k rows per task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def preview_rows(df: DataFrame, n: int, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows; in a repeatable order when ``order_by`` is given."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def with_position(df: DataFrame, *order: str) -> DataFrame:
    """``df`` with each row's ``position`` (0, 1, ...) in ascending ``order``.

    Rows are put into ranges of the order and numbered within each, so no task sorts them all.
    """
    ranges = materialize(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = ranges.groupBy("_range").count().select("_range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order)) - 1 + F.col("_before")
    return ranges.join(before, "_range").withColumn("position", place).drop("_range", "_before")
