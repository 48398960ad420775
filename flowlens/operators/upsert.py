"""Keep-the-latest tables that grow by the rows that changed.

A table holds one or more versions of each key, in buckets of the key's hash and, within these, one partition
per batch of changes.  A batch reads only the buckets of its own keys, and readers take the latest version of
each key.  Nothing stored is rewritten, so a run that stops halfway loses nothing, and applying the same updates
again appends nothing.  Compaction writes the latest versions to a new folder, which readers use from then on.
A table has one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from flowlens.workspace import materialize

BATCH, BUCKET = "batch", "bucket"
#: Buckets of a new table; compaction adds more as it grows.
BUCKETS = 8
#: Keys a bucket holds on average before compaction gives the table more buckets.
BUCKET_KEYS = 5_000_000


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the one with the greatest ``order`` tuple."""
    rest = [c for c in df.columns if c not in keys]
    best = df.groupBy(*keys).agg(F.max(F.struct(*order, *[c for c in rest if c not in order])).alias("_m"))
    return best.select(*keys, *[F.col(f"_m.{c}").alias(c) for c in rest])


def current_folder(spark: SparkSession, path: str) -> tuple[str, int]:
    """Folder and number of buckets of the table at ``path``: those of its latest compaction, if any."""
    folders = read_if_exists(spark, f"{path}-folders")
    latest = None if folders is None else folders.orderBy(F.desc("number")).first()
    return (path, BUCKETS) if latest is None else (f"{path}-{latest['name']}", latest["buckets"])


def read_latest(spark: SparkSession, path: str, keys: Sequence[str], order: Sequence[str]) -> DataFrame | None:
    """The latest version of each key of the table at ``path``, or None without a table."""
    stored = read_if_exists(spark, current_folder(spark, path)[0])
    return None if stored is None else latest_per_key(stored.drop(BATCH, BUCKET), keys, order)


def is_newer(new: str, old: str, order: Sequence[str]) -> Column:
    """Lexicographic ``new.order > old.order``, a NULL stored value counting as oldest."""
    expr = F.lit(False)
    for c in reversed(order):
        n, o = F.col(f"{new}.{c}"), F.col(f"{old}.{c}")
        greater = F.coalesce(n > o, F.lit(False)) | (o.isNull() & n.isNotNull())
        expr = greater | (n.eqNullSafe(o) & expr)
    return expr


def bucket_of(keys: Sequence[str], buckets: int) -> Column:
    """Bucket of a row, by the hash of its keys."""
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def append_batch(rows: DataFrame, folder: str, keys: Sequence[str], buckets: int, batch: str) -> None:
    """Write ``rows`` as partition ``batch`` of their buckets, in files of even size."""
    (rows.withColumn(BUCKET, bucket_of(keys, buckets)).withColumn(BATCH, F.lit(batch)).hint("rebalance", BUCKET)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BUCKET, BATCH).parquet(folder))


def touched_buckets(stored: DataFrame, updates: DataFrame, keys: Sequence[str], buckets: int) -> DataFrame:
    """Stored rows in the buckets that the keys of ``updates`` fall into."""
    touched = [r[0] for r in updates.select(bucket_of(keys, buckets)).distinct().collect()]
    return stored.where(F.col(BUCKET).isin(touched))


def compact(spark: SparkSession, path: str, keys: Sequence[str], order: Sequence[str]) -> None:
    """Keep only the latest version of each key of the table at ``path``.

    They go to a new folder with as many buckets as their number calls for.  The folder is listed last, so a
    stop before that changes nothing.  The old folder stays for queries that still read it.
    """
    latest = read_latest(spark, path, keys, order)
    if latest is None:
        return
    latest = materialize(latest)
    buckets, name = max(BUCKETS, latest.count() // BUCKET_KEYS), str(uuid.uuid4())
    append_batch(latest, f"{path}-{name}", keys, buckets, "compacted")
    folders = read_if_exists(spark, f"{path}-folders")
    number = 1 if folders is None else 1 + (folders.agg(F.max("number")).first()[0] or 0)
    (spark.createDataFrame([(number, name, buckets)], "number bigint, name string, buckets int").coalesce(1)
     .write.mode("append").parquet(f"{path}-folders"))


def upsert_latest(spark: SparkSession, path: str, updates: DataFrame, keys: Sequence[str],
                  order: Sequence[str], batch: str) -> int:
    """Append to the table at ``path`` the keys of ``updates`` that are new or newer than stored.

    The rows go to partition ``batch``; a repeated batch replaces only its own partitions.  Returns the
    number of keys changed.
    """
    folder, buckets = current_folder(spark, path)
    stored = read_if_exists(spark, folder)
    if stored is not None and BUCKET not in stored.columns:  # written before tables had buckets
        compact(spark, path, keys, order)
        folder, buckets = current_folder(spark, path)
        stored = spark.read.parquet(folder)
    changed = materialize(latest_per_key(updates, keys, order))
    if stored is not None:
        others = touched_buckets(stored, changed, keys, buckets).where(F.col(BATCH).cast("string") != batch)
        earlier = latest_per_key(others.select(*updates.columns), keys, order)
        joined = changed.alias("u").join(earlier.withColumn("_stored", F.lit(True)).alias("s"), list(keys), "left")
        changed = materialize(joined.where(F.col("_stored").isNull() | is_newer("u", "s", order)).select(
            *keys, *[F.col(f"u.{c}").alias(c) for c in changed.columns if c not in keys]))
    count = changed.count()
    if count:
        append_batch(changed, folder, keys, buckets, batch)
    return count
