"""Reading documents and running Python over their texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Texts that are measured, and held as Python objects, at a time.
PART_ROWS = 500


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def whole_text(name: str = "text") -> Column:
    """The text column, with null as the empty text."""
    return F.coalesce(F.col(name), F.lit(""))


def with_text_columns(docs: DataFrame, measure: Callable[[list[str | None]], Sequence[list]], added: str,
                      text: str = "text", carry: Sequence[str] | None = None) -> DataFrame:
    """``docs`` with columns computed from each text by ``measure``, one Arrow batch at a time.

    ``added`` names and types the new columns; ``measure`` returns their values for a batch of
    texts.  ``carry`` lists the columns to keep (default: all).  An input column with the name of
    a new one is replaced.
    """
    new = T.StructType.fromDDL(added)
    taken = {name.lower() for name in new.names}
    kept = [name for name in (docs.columns if carry is None else carry) if name.lower() not in taken]
    schema = T.StructType([docs.schema[name] for name in kept] + new.fields)
    arrow = to_arrow_schema(schema)

    def run(batches):
        parts = (batch.slice(first, PART_ROWS) for batch in batches for first in range(0, batch.num_rows, PART_ROWS))
        for batch in parts:
            values = measure(batch.column(len(kept)).to_pylist())
            columns = [batch.column(i).cast(arrow.field(i).type) for i in range(len(kept))]
            columns += [pa.array(v, arrow.field(len(kept) + i).type) for i, v in enumerate(values)]
            yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return docs.select(*(F.col(f"`{name}`") for name in kept), F.col(f"`{text}`").alias("text to measure")).mapInArrow(run, schema)
