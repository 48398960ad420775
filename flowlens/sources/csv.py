"""Delimited text exports: reading with a declared schema, and writing them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: How text that would break a line or be mistaken for another is written; the backslash comes first.
ESCAPES = (("\\", "\\b"), ("\n", "\\n"), ("\r", "\\r"))
NULL_TEXT, EMPTY_TEXT = "\\N", "\\e"


def read_csv(spark: SparkSession, path: str, header: bool, schema: T.StructType | str | None = None,
             infer: bool = False) -> DataFrame:
    """Read comma-separated files.

    ``header`` is required: whether the first line of each file names the columns.
    With a ``schema`` no inference pass is made; otherwise every column is text
    unless ``infer`` asks Spark to infer types (an extra scan of the input).
    Empty fields read as NULL.
    """
    reader = spark.read.option("header", header).option("mode", "PERMISSIVE").option("escape", '"')
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, header: bool = True, mode: str = "overwrite") -> None:
    """Write ``df`` as comma-separated files keeping leading and trailing spaces, so
    that reading them back with the same schema gives the same rows."""
    (df.write.mode(mode).option("header", header).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def _text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def escape_text(df: DataFrame, null: str | None = NULL_TEXT) -> DataFrame:
    """``df`` with text columns free of line breaks, and NULL and empty text told apart.

    ``null`` stands for NULL; None leaves such fields empty.
    """
    def escaped(name: str):
        c = F.col(name)
        for plain, code in ESCAPES:
            c = F.replace(c, F.lit(plain), F.lit(code))
        return F.when(F.col(name).isNull(), F.lit(null)).when(F.col(name) == "", F.lit(EMPTY_TEXT)).otherwise(c)

    return df.withColumns({name: escaped(name) for name in _text_columns(df)})


def unescape_text(df: DataFrame) -> DataFrame:
    """The text columns as they were before ``escape_text``."""
    def plain_text(name: str):
        c = F.col(name)
        for plain, code in reversed(ESCAPES):
            c = F.replace(c, F.lit(code), F.lit(plain))
        return F.when(F.col(name) == NULL_TEXT, F.lit(None)).when(F.col(name) == EMPTY_TEXT, F.lit("")).otherwise(c)

    return df.withColumns({name: plain_text(name) for name in _text_columns(df)})
