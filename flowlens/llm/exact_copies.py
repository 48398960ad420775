"""Exact de-duplication of texts by recursive hash partitioning (a Grace hash join with itself)."""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.texts import read_documents, whole_text

#: Bytes of distinct texts that a task compares in memory.
TABLE_BYTES = 64 << 20
SPILL_FILES = 16

Group = tuple[str, int | None, int]  # text, largest id, rows


def later(a: int | None, b: int | None) -> int | None:
    """The larger id; null is smaller than any."""
    return b if a is None else a if b is None else max(a, b)


def merge_in_table(groups: Iterable[Group], limit: int) -> Iterator[tuple[dict, bool]]:
    """Tables of merged groups, each closed when its texts reach ``limit`` bytes; whether it is the last.

    A Python dict is the open-addressing table: it probes by hash and compares the complete text.
    """
    table: dict[str, tuple[int | None, int]] = {}
    size = 0
    for text, last, rows in groups:
        if (known := table.get(text)) is not None:
            table[text] = later(known[0], last), known[1] + rows
            continue
        if size > limit:
            yield table, False
            table, size = {}, 0
        table[text] = last, rows
        size += len(text) + 200
    yield table, True


def merge_all(groups: Iterable[Group], limit: int = TABLE_BYTES, level: int = 0) -> Iterator[Group]:
    """Every distinct text once, with the largest id and the number of rows over all its groups.

    What outgrows one table is dealt by hash to spill files, each of which is merged in the same way
    with another hash.  The files are the task's own scratch space and vanish with it.
    """
    tables = merge_in_table(groups, limit)
    table, complete = next(tables)
    if complete:
        for text, (last, rows) in table.items():
            yield text, last, rows
        return
    files = [tempfile.TemporaryFile() for _ in range(SPILL_FILES)]
    while True:
        for text, (last, rows) in table.items():
            part = xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass"), level) % SPILL_FILES
            pickle.dump((text, last, rows), files[part])
        if complete:
            break
        table, complete = next(tables)
    del table
    for file in files:
        file.seek(0)
        yield from merge_all(spilled(file), limit, level + 1)
        file.close()


def spilled(file) -> Iterator[Group]:
    """The groups written to a spill file."""
    while True:
        try:
            yield pickle.load(file)
        except EOFError:
            return


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[Group]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)


def batches_of(rows: Iterable[tuple], names: list[str], types: list[pa.DataType], size: int = 1000) -> Iterator[pa.RecordBatch]:
    """Arrow batches of at most ``size`` rows."""
    held: list[tuple] = []

    def batch() -> pa.RecordBatch:
        columns = zip(*held, strict=True) if held else [[] for _ in names]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    for row in rows:
        held.append(row)
        if len(held) == size:
            yield batch()
            held = []
    if held:
        yield batch()


def copy_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Texts that several rows share: text_sha256, keep_id (the largest key) and group_size.

    Each task first merges the copies that it reads itself, so a text that fills a third of the table
    reaches the shuffle as a few rows.  The shuffle then deals texts by hash, and each task merges
    its share.
    """
    names, types = ["text", "last", "rows"], [pa.string(), pa.int64(), pa.int64()]

    def local(batches):
        merged = ((t, *v) for table, _ in merge_in_table(rows_of(batches), TABLE_BYTES) for t, v in table.items())
        yield from batches_of(merged, names, types)

    def total(batches):
        shared = ((hashlib.sha256(t.encode("utf-8", "surrogatepass")).hexdigest(), last, rows)
                  for t, last, rows in merge_all(rows_of(batches)) if rows > 1)
        yield from batches_of(shared, ["text_sha256", "keep_id", "group_size"], types, 10_000)

    rows = docs.select(whole_text(text).alias("text"), F.col(f"`{key}`").cast("long").alias("last"), F.lit(1).cast("long").alias("rows"))
    return (rows.mapInArrow(local, "text string, last long, rows long")
            .repartition("text")
            .mapInArrow(total, "text_sha256 string, keep_id long, group_size long"))


def mark_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with keep_id, group_size, kept and text_sha256.  Of equal texts the largest key stays.

    Null counts as the empty text, and a null key as smaller than any.  Rows that repeat both text and
    key are one document delivered twice, and are kept or dropped together.  Input columns of the four
    names are replaced.
    """
    groups = copy_groups(docs, key, text)
    docs = docs.drop("text_sha256", "keep_id", "group_size", "kept")
    return (docs.withColumn("text_sha256", F.sha2(whole_text(text).cast("binary"), 256))
            .join(groups, "text_sha256", "left")
            .select(*(F.col(f"`{c}`") for c in docs.columns),
                    F.when(F.col("group_size").isNull(), F.col(f"`{key}`")).otherwise(F.col("keep_id")).alias("keep_id"),
                    F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
                    (F.col("group_size").isNull() | F.col(f"`{key}`").eqNullSafe(F.col("keep_id"))).alias("kept"),
                    "text_sha256"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which of its exact copies stays: doc_id, keep_id, group_size, kept, text_sha256."""
    marked = mark_copies(read_documents(spark, data_dir).select("doc_id", "text"))
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
