"""Shards by jump consistent hashing: growing the shard count moves only the rows the new shard takes."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from flowlens.llm.texts import read_documents, whole_text

#: Rows that one numbering task is meant to sort.
BLOCK_ROWS = 200_000


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each 64-bit key among ``shards``, without a table of shards.

    Follows the jumps that a key makes while shards are appended one by one; all keys of the
    batch jump together until every next jump leads past the last shard.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), np.int64)
    moving = np.arange(len(state))
    while len(moving):
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        chance = ((state[moving] >> np.uint64(33)) + np.uint64(1)).astype(np.float64)
        jump = np.floor((shard[moving] + 1) * (2.0**31 / chance))
        moving, jump = moving[jump < shards], jump[jump < shards]
        shard[moving] = jump.astype(np.int64)
    return shard


def jump_shard(key: Column, shards: int) -> Column:
    """Column form of ``jump_hash`` over the 64-bit hash of ``key``; a null key has a shard too."""

    @F.pandas_udf("int")
    def shard(hashed: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashed.to_numpy(np.int64).view(np.uint64).copy(), shards).astype(np.int32))

    return shard(F.xxhash64(key))


def assign_shards(docs: DataFrame, key: str, shards: int, blocks: int | None = None) -> DataFrame:
    """``docs`` with ``shard``, ``grown_shard`` (with one more shard) and ``slot``, its place in the shard.

    Slots are gapless from 0.  Each shard is numbered in blocks of keys, so that no task sorts a whole
    shard; a block's first slot is the row count of the blocks before it.  Rows of equal keys share a
    block and follow each other in any order.  Input columns of these three names are replaced.
    """
    docs = docs.drop("shard", "grown_shard", "slot", "block of keys", "rows before")
    if blocks is None:
        blocks = 1 + docs.count() // (BLOCK_ROWS * shards)
    placed = docs.withColumns({
        "shard": jump_shard(F.col(f"`{key}`"), shards),
        "grown_shard": jump_shard(F.col(f"`{key}`"), shards + 1),
        "block of keys": F.pmod(F.xxhash64(F.lit("block"), F.col(f"`{key}`")), F.lit(blocks)),
    })
    earlier = Window.partitionBy("shard").orderBy("block of keys").rowsBetween(Window.unboundedPreceding, -1)
    before = (placed.groupBy("shard", "block of keys").agg(F.count("*").alias("rows"))
              .select("shard", "block of keys", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows before")))
    within = Window.partitionBy("shard", "block of keys").orderBy(f"`{key}`")
    return (placed.withColumn("slot", F.row_number().over(within) - 1)
            .join(before, ["shard", "block of keys"])
            .withColumn("slot", (F.col("slot") + F.col("rows before")).cast("long"))
            .select(*docs.columns, "shard", "slot", "grown_shard"))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Places every document in one of ``shards`` shards by its doc_id.

    One row per document: doc_id, size (UTF-8 bytes plus 1), text_crc32, law (``key``: only doc_id and
    the shard count decide), shard, slot, grown_shard.  A null text has no bytes.
    """
    docs = read_documents(spark, data_dir).select(
        "doc_id",
        (F.octet_length(whole_text()) + 1).cast("long").alias("size"),
        F.crc32(whole_text().cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return assign_shards(docs, "doc_id", shards)
