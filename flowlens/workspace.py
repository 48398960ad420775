"""Where jobs keep the tables, models and stream checkpoints they write.

Everything lives under the session's checkpoint directory, the shared folder a
cluster names in ``spark.checkpoint.dir``.  Only a local session without that
setting gets a private folder, created once and registered as its checkpoint
directory.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint directory; set one only for a local session lacking it."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="flowlens-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def dataset_tag(data_dir: str) -> str:
    """Short stable tag of an input folder, so outputs of different inputs never mix."""
    return hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]


def job_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Path of a job output for the tables in ``data_dir``."""
    return "/".join([checkpoint_root(spark), "flowlens", dataset_tag(data_dir), *parts])


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the checkpoint directory and continue from the written copy.

    Cuts the lineage, so later passes re-read the copy instead of recomputing it,
    and a lost executor costs a re-read, not a recomputation.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def write_table(df: DataFrame) -> DataFrame:
    """Like ``materialize``, but as a Parquet table, whose size on disk Spark knows.

    A checkpoint keeps the size that was estimated for its plan.  For joins that may be a product, so in a loop
    of joins the digits of that number multiply with every round, until they fill the driver's memory.
    """
    path = f"{checkpoint_root(df.sparkSession)}/tables/{uuid.uuid4()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
