"""Attaching small per-group results back onto large tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_small(large: DataFrame, small: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join a per-group table onto ``large`` by ``keys``; Spark broadcasts it if it proves small.

    With no keys, the small side is one row, and its values are attached as literals.
    """
    if keys:
        return large.join(small, list(keys), how)
    row = small.first()
    return large.withColumns({
        f.name: F.lit(row[f.name] if row else None).cast(f.dataType) for f in small.schema.fields
    })
