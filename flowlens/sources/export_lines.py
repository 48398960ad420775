"""Typed parsing of raw probe export lines.

An export line holds the 49 fields of a flow, comma-separated, in export order,
without quoting.  Parsing is one projection of built-in expressions: the line is
split once, every field is checked against its type, and each line is classed as
a header, an empty line, a good line or a bad line with the reason it failed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens import schema
from flowlens.functions import text

FIELD_COUNT = len(schema.EXPORT_FIELDS)


def _field_pattern(kind: str) -> str:
    """Regular expression of one well-formed field (empty allowed: it reads as NULL)."""
    if kind == "string":
        return "[^,]*"
    if kind in ("int", "bigint"):
        return "(?:-?[0-9]+)?"
    return r"(?:[-+]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][-+]?[0-9]+)?)?"


# A line whose 49 comma-separated fields all have the shape their type needs.
LINE_PATTERN = "^" + ",".join(_field_pattern(kind) for _, kind in schema.EXPORT_FIELDS) + r"\z"


def _typed(raw: Column, kind: str) -> Column:
    return raw if kind == "string" else raw.try_cast(kind)


def _field_ok(raw: Column, kind: Column) -> Column:
    """Whether one text field fits its type name (used to name the first bad field)."""
    return ((raw == "") | (kind == "string")
            | ((kind == "int") & raw.rlike(text.INTEGER_TEXT) & raw.try_cast("int").isNotNull())
            | ((kind == "bigint") & raw.rlike(text.INTEGER_TEXT) & raw.try_cast("bigint").isNotNull())
            | ((kind == "float") & raw.rlike(text.DECIMAL_TEXT)))


def first_bad_field(line: Column) -> Column:
    """Name of the first field of a 49-field line that does not fit its type."""
    raw = F.split(line, ",", -1)
    names = F.array(*[F.lit(n) for n in schema.EXPORT_COLUMNS])
    kinds = F.array(*[F.lit(k) for _, k in schema.EXPORT_FIELDS])
    flagged = F.transform(F.sequence(F.lit(1), F.lit(FIELD_COUNT)), lambda i: F.when(
        ~_field_ok(F.element_at(raw, i), F.element_at(kinds, i)), F.element_at(names, i)))
    return F.element_at(F.filter(flagged, lambda x: x.isNotNull()), 1)


def header_line(line_no: Column, line: Column, first_name: str = "srcip") -> Column:
    """Line 1 whose first field, without a leading byte-order mark and spaces, names the
    first export column in any case."""
    first = F.split(line, ",", -1)[0]
    bare = F.trim(F.regexp_replace(first, "^﻿", ""))
    return (line_no == 1) & (F.lower(bare) == F.lit(first_name))


def _fields_as_text() -> str:
    return ", ".join(f"`{name}` STRING" for name in schema.EXPORT_COLUMNS)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``kind`` ('header', 'empty', 'good' or 'bad'), ``reason`` and the 49 typed fields.

    The line is read once by the CSV parser (comma separator, no quoting, no
    trimming) into 49 text fields; an empty field is NULL.  One regular expression
    over the whole line checks that every field has its type's shape: integers an
    optional '-' and ASCII digits, floats a plain decimal number with an optional
    exponent.  Typed values are plain casts (floats round to the nearest float);
    an integer out of range fails its cast and makes the line bad.  Only bad lines
    have their first failing field looked up.
    """
    options = {"sep": ",", "quote": "", "escape": "", "mode": "PERMISSIVE"}
    split = lines.select("*", F.from_csv(F.col("line"), _fields_as_text(), options).alias("_f"),
                         F.size(F.split(F.col("line"), ",", -1)).alias("_n"),
                         F.col("line").rlike(LINE_PATTERN).alias("_shape"))
    parsed = split.select("*", *[_typed(F.col(f"_f.{name}"), kind).alias(name)
                                 for name, kind in schema.EXPORT_FIELDS])
    overflow = F.lit(False)
    for name, kind in schema.EXPORT_FIELDS:
        if kind in ("int", "bigint"):
            overflow = overflow | (F.col(f"_f.{name}").isNotNull() & F.col(name).isNull())
    is_header = header_line(F.col("line_no"), F.col("line"))
    is_empty = F.col("line").rlike(r"^\s*$")
    reason = (F.when(is_header | is_empty, F.lit(None).cast("string"))
              .when(F.col("_n") != FIELD_COUNT,
                    F.concat(F.lit("expected 49 fields, found "), F.col("_n").cast("string")))
              .when(~F.col("_shape") | overflow,
                    F.concat(F.lit("bad value in "), F.coalesce(first_bad_field(F.col("line")), F.lit("line")))))
    flagged = parsed.select("*", is_header.alias("_h"), is_empty.alias("_e"), reason.alias("reason"))
    kind = (F.when(F.col("_h"), F.lit("header")).when(F.col("_e"), F.lit("empty"))
            .when(F.col("reason").isNotNull(), F.lit("bad")).otherwise(F.lit("good")))
    return flagged.select(*lines.columns, kind.alias("kind"), "reason", *schema.EXPORT_COLUMNS)


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_name, line_no); repeated loads of a file are exact copies."""
    return lines.dropDuplicates(["file_name", "line_no"])


def typed_rows(classified: DataFrame) -> DataFrame:
    """Good lines as typed flow rows: file_name, line_no and the 49 export columns."""
    return classified.where(F.col("kind") == "good").select("file_name", "line_no", *schema.EXPORT_COLUMNS)


def quarantined(classified: DataFrame) -> DataFrame:
    """Bad lines with their text and the first reason they failed."""
    return classified.where(F.col("kind") == "bad").select("file_name", "line_no", "line", "reason")
