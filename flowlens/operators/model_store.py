"""Fitted models, each run in a folder of its own, listed in a table that is written last.

A run that stops halfway is never listed, so the models saved before stay usable as they were.  Readers take the
latest run in use, or the latest one fitted on exactly the rows at hand.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators.upsert import read_if_exists


def fingerprint(df: DataFrame) -> str:
    """Text that changes when rows are added, dropped or altered, but not with their order."""
    row = df.agg(F.count("*"), F.sum(F.xxhash64(*df.columns).cast("decimal(20,0)"))).first()
    return f"{row[0]}:{row[1] or 0}"


def new_run(base: str) -> str:
    """Folder for the files of one training run."""
    return f"{base}/{uuid.uuid4()}"


def list_run(spark: SparkSession, base: str, run: str, rows: str, in_use: bool) -> None:
    """Make a finished run known: the rows it was fitted on, and whether scoring jobs shall use it."""
    runs = read_if_exists(spark, f"{base}/runs")
    number = 1 if runs is None else 1 + (runs.agg(F.max("number")).first()[0] or 0)
    spark.createDataFrame([(number, run, rows, in_use)], "number bigint, run string, rows string, in_use boolean").coalesce(1) \
        .write.mode("append").parquet(f"{base}/runs")


def latest_run(spark: SparkSession, base: str, rows: str | None = None) -> str | None:
    """Folder of the latest run fitted on ``rows``, or without that of the latest run in use; None if there is none."""
    runs = read_if_exists(spark, f"{base}/runs")
    if runs is None:
        return None
    wanted = F.col("in_use") if rows is None else F.col("rows") == rows
    return runs.where(wanted).agg(F.max_by("run", "number")).first()[0]
