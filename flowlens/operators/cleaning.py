"""Cleaning operators: null fill, sentinel replacement, space stripping, recoding.

Each is one projection, so chains of them collapse into a single codegen stage.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens import schema
from flowlens.functions import text


def _string_columns(df: DataFrame, cols: Iterable[str] | None) -> list[str]:
    names = list(cols) if cols is not None else df.columns
    kinds = dict((f.name, f.dataType) for f in df.schema.fields)
    return [c for c in names if isinstance(kinds[c], T.StringType)]


def fill_nulls(df: DataFrame, value: str, cols: Iterable[str] | None = None) -> DataFrame:
    """Fill NULL cells of string columns with ``value``; numeric NULLs stay."""
    targets = set(_string_columns(df, cols))
    return df.select(*[
        text.fill_sentinel(F.col(c), value, None).alias(c) if c in targets else F.col(c)
        for c in df.columns
    ])


def replace_sentinel(df: DataFrame, sentinel: str, value: str, cols: Iterable[str] | None = None) -> DataFrame:
    """Replace string cells exactly equal to ``sentinel`` with ``value``.

    Only string columns are compared, so numeric columns keep their type.
    """
    targets = set(_string_columns(df, cols))
    return df.select(*[
        F.when(F.col(c) == F.lit(sentinel), F.lit(value)).otherwise(F.col(c)).alias(c)
        if c in targets else F.col(c)
        for c in df.columns
    ])


def strip_spaces(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Remove every space from the given string columns."""
    return df.withColumns({c: text.remove_spaces(F.col(c)) for c in cols})


def recode_values(df: DataFrame, col: str, mapping: Mapping[str, str]) -> DataFrame:
    """Map whole values of ``col`` through ``mapping``; other values pass through."""
    expr = F.col(col)
    for old, new in mapping.items():
        expr = F.when(F.col(col) == F.lit(old), F.lit(new)).otherwise(expr)
    return df.withColumn(col, expr)


def clean_text(df: DataFrame, cols: Iterable[str] = schema.TEXT_COLUMNS) -> DataFrame:
    """Clean the text columns ``cols`` of flow records; cleaning twice equals cleaning once.

    NULL becomes 'Normal'; service and attack_cat lose every space; what is then '-' becomes
    'Normal' too; and attack categories take their usual names.
    """
    cols = list(cols)
    df = fill_nulls(df, "Normal", cols)
    df = strip_spaces(df, [c for c in cols if c in ("service", "attack_cat")])
    df = replace_sentinel(df, "-", "Normal", cols)
    return recode_values(df, "attack_cat", schema.CATEGORY_ALIASES) if "attack_cat" in cols else df


def clean_flows(flows: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Clean and type raw flow records for profiling and classification.

    Text columns are cleaned by ``clean_text``.
    ct_ftp_cmd is parsed to int (NULL unless whole-number text), attack_label
    becomes the text '0' or '1'.  Endpoint columns are dropped; rows are kept as
    they are, repeats included.  ``keep`` names further columns to pass through.
    """
    out = [F.col(c) for c in keep]
    for name in schema.CLEAN_COLUMNS:
        c = F.col(name)
        if name in schema.TEXT_COLUMNS:
            expr = c
        elif name == "ct_ftp_cmd":
            expr = text.parse_integer(c.cast("string"), "int", trim=True)
        elif name == "attack_label":
            expr = c.cast("int").cast("string")
        elif name == "flow_id":
            expr = c.cast("bigint")
        else:
            expr = c.cast(schema.CLEAN_TYPES[name])
        out.append(expr.alias(name))
    return clean_text(flows).select(*out)


def drop_copies(df: DataFrame) -> DataFrame:
    """Keep one of each set of equal rows, as tables need whose rows with equal keys are exact copies.

    Planned as a hash aggregate over all columns, so copies collapse in each task before the
    shuffle and a hot key never lands whole in one task.
    """
    return df.distinct()
