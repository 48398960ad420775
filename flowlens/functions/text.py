"""Cleaning and strict parsing of text cells, as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole numbers as text: an optional minus sign and ASCII digits.
INTEGER_TEXT = r"^-?[0-9]+\z"
# Decimal numbers as text: optional sign, digits with an optional point, optional exponent.
DECIMAL_TEXT = r"^[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\z"


def fill_sentinel(c: Column, value: str, sentinel: str | None) -> Column:
    """Replace NULL, and a cell exactly equal to ``sentinel``, by ``value``."""
    missing = c.isNull() if sentinel is None else (c.isNull() | (c == F.lit(sentinel)))
    return F.when(missing, F.lit(value)).otherwise(c)


def remove_spaces(c: Column) -> Column:
    """Remove every U+0020 space, inner ones too (not a trim)."""
    return F.replace(c, F.lit(" "), F.lit(""))


def parse_integer(c: Column, kind: str = "int", trim: bool = False) -> Column:
    """Whole-number text to ``kind`` ('int' or 'bigint'); NULL unless it is an
    optional '-' and ASCII digits that fit the type."""
    t = F.trim(c) if trim else c
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast(kind))


def parse_float(c: Column) -> Column:
    """Decimal text to the nearest float; NULL unless it is a plain decimal number."""
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("float"))
