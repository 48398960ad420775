"""Projections and row filters: positional names, column selection, typed casts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens.functions import text


def rename_positional(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Name every column by position; the number of names must match."""
    if len(names) != len(df.columns):
        raise ValueError(f"expected {len(df.columns)} names, got {len(names)}")
    return df.toDF(*names)


def select_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Keep and order the named columns."""
    return df.select(*[F.col(f"`{c}`") for c in cols])


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop the named columns; names the table lacks are ignored."""
    return df.drop(*cols)


def select_numeric(df: DataFrame) -> DataFrame:
    """Keep the columns of numeric type (integral, floating and decimal)."""
    return df.select(*[F.col(f"`{f.name}`") for f in df.schema.fields if isinstance(f.dataType, T.NumericType)])


def _cast(c: Column, kind: str, strict: bool) -> Column:
    if strict:
        return c.cast(kind)
    if kind in ("int", "bigint", "smallint", "tinyint"):
        return text.parse_integer(c.cast("string"), kind, trim=True)
    return c.try_cast(kind)


def cast_columns(df: DataFrame, types: Mapping[str, str], strict: bool = False) -> DataFrame:
    """Cast columns in one projection; other columns pass through.

    Lenient casts (the default) give NULL for a value that does not fit: whole
    numbers must be an optional '-' and ASCII digits, after trimming spaces.
    ``strict`` casts fail the job on such a value instead.
    """
    return df.select(*[
        _cast(F.col(f"`{c}`"), types[c], strict).alias(c) if c in types else F.col(f"`{c}`")
        for c in df.columns])


def filter_rows(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Keep rows satisfying ``predicate`` (a column or a SQL expression)."""
    return df.where(predicate)
