"""Train/test assignment that is repeatable by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_fraction(key: Column, seed: int) -> Column:
    """A key's uniform draw in [0, 1): the first 8 hex digits of md5('<seed>:<key>') / 2^32."""
    text = F.concat(F.lit(f"{seed}:"), key.cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") / F.lit(float(2 ** 32))


def split_by_key(df: DataFrame, key: str, seed: int, train_share: float, col: str = "split") -> DataFrame:
    """Add ``col`` = 'train' or 'test' from a hash of the key.

    Repeats of a key share a side, and the result does not depend on row order or
    partitioning, unlike ``randomSplit``.
    """
    side = F.when(key_fraction(F.col(key), seed) < F.lit(train_share), F.lit("train")).otherwise(F.lit("test"))
    return df.withColumn(col, side)


def random_split(df: DataFrame, weights: Sequence[float], seed: int | None = None) -> list[DataFrame]:
    """Spark's row-level random split (sizes approximate; depends on partitioning)."""
    return df.randomSplit(list(weights), seed) if seed is not None else df.randomSplit(list(weights))
