"""Token files that give any token without decoding its neighbours.

Ids are stored as directly addressable codes.  The first level holds the lowest byte of every id, and a
bitmap marks the ids that go on; the next level holds the next byte of those alone, and so on.  A rank
directory counts the marks before each stretch of a bitmap, so the place of an id on the next level is
found in constant time.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.window import Window

from flowlens.llm.encoding import tokenizer_file
from flowlens.llm.text_encoder import read_tokenizer, text_encoder
from flowlens.llm.texts import read_documents
from flowlens.workspace import checkpoint_root

#: Bits between two entries of a rank directory.
STRETCH = 512
#: Tokens of a segment, closed at the end of the document that fills it.
SEGMENT_TOKENS = 1 << 20
LEVELS = "array<struct<low binary, more binary, ranks binary>>"


def to_levels(ids: np.ndarray) -> list[dict[str, bytes]]:
    """Directly addressable codes of unsigned ids."""
    levels = []
    while len(ids):
        more = ids > 0xFF
        stretches = np.add.reduceat(more, np.arange(0, len(more), STRETCH), dtype=np.int64)
        levels.append({
            "low": (ids & 0xFF).astype(np.uint8).tobytes(),
            "more": np.packbits(more).tobytes(),
            "ranks": (np.cumsum(stretches) - stretches).astype("<u4").tobytes(),
        })
        ids = ids[more] >> 8
    return levels


def from_levels(levels: list[dict[str, bytes]]) -> np.ndarray:
    """All ids of a segment."""
    ids = np.zeros(0, np.uint32)
    for level in reversed(levels):
        low = np.frombuffer(level["low"], np.uint8).astype(np.uint32)
        more = np.unpackbits(np.frombuffer(level["more"], np.uint8), count=len(low)).astype(bool)
        low[more] |= ids << np.uint32(8)
        ids = low
    return ids


def token_at(levels: list[dict[str, bytes]], at: int) -> int:
    """One id of a segment, from one byte, one bit and one rank a level."""
    token = 0
    for depth, level in enumerate(levels):
        token |= level["low"][at] << 8 * depth
        if not level["more"][at >> 3] >> (7 - (at & 7)) & 1:
            break
        stretch = at // STRETCH
        rank = int(np.frombuffer(level["ranks"], "<u4", 1, 4 * stretch)[0])
        before = int.from_bytes(level["more"][stretch * STRETCH // 8:at // 8 + 1], "big") >> (8 - (at & 7))
        at = rank + before.bit_count()
    return token


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Encodes documents, ends each with ``end_id``, and writes their ids in ascending order of the key.

    Each row of the files is a segment: its file number ``part``, its first token ``start`` in that part,
    the keys and token counts of its documents, and the levels.  Parts follow each other in key order,
    null keys first; rows of equal keys in any order.  A null or empty text is the end id alone.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))
    schema = T.StructType([
        *T.StructType.fromDDL("part int, start long").fields,
        T.StructField("keys", T.ArrayType(docs.schema[key].dataType)),
        *T.StructType.fromDDL(f"counts array<long>, levels {LEVELS}").fields,
    ])
    arrow = to_arrow_schema(schema)
    end = np.array([end_id], "<u4").tobytes()

    def run(batches):
        encode_all = text_encoder(vocabulary.value).encode_all
        part, start, keys, ids, tokens = TaskContext.get().partitionId(), 0, [], [], 0

        def segment() -> pa.RecordBatch:
            levels = to_levels(np.frombuffer(b"".join(ids), "<u4"))
            values = (part, start, keys, [len(x) // 4 for x in ids], levels)
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, arrow, strict=True)], schema=arrow)

        for batch in batches:
            for one, encoded in zip(batch.column(0).to_pylist(), encode_all(batch.column(1)), strict=True):
                keys.append(one)
                ids.append(encoded + end)
                tokens += len(ids[-1]) // 4
                if tokens >= SEGMENT_TOKENS:
                    yield segment()
                    start, keys, ids, tokens = start + tokens, [], [], 0
        if ids:
            yield segment()

    ordered = (docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
               .repartitionByRange("key").sortWithinPartitions("key"))
    ordered.mapInArrow(run, schema).write.parquet(path)


def segment_tokens() -> Column:
    """Number of tokens in a segment."""
    return F.aggregate("counts", F.lit(0).cast("long"), lambda total, n: total + n)


def first_tokens(segments: DataFrame) -> DataFrame:
    """For each part, the tokens of all parts before it: part, first.  One row per written file."""
    parts = segments.groupBy("part").agg(F.sum(segment_tokens()).alias("tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return parts.select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("first"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of token files: key, start (ids of all documents before it), n_tokens, and ids."""
    segments = spark.read.parquet(path)
    firsts = first_tokens(segments)
    schema = T.StructType([T.StructField("key", segments.schema["keys"].dataType.elementType),
                           *T.StructType.fromDDL("part int, start long, n_tokens long, ids binary").fields])
    arrow = to_arrow_schema(schema)

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids = from_levels(row["levels"]).astype("<u4")
                ends = np.cumsum(row["counts"])
                starts = ends - row["counts"]
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["keys"], arrow.field(0).type),
                    pa.array([row["part"]] * len(ends), pa.int32()),
                    pa.array(starts + row["start"], pa.int64()),
                    pa.array(row["counts"], pa.int64()),
                    pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends, strict=True)], pa.binary()),
                ], schema=arrow)

    documents = segments.mapInArrow(run, schema)
    return documents.join(F.broadcast(firsts), "part").select("key", (F.col("start") + F.col("first")).alias("start"), "n_tokens", "ids")


def read_tokens(spark: SparkSession, path: str, positions: DataFrame, position: str = "position") -> DataFrame:
    """Single tokens of token files: position and token, one row per distinct position asked for.

    Positions count from 0 over all documents; null ones and those outside the files give no row.  Each
    token is read from its place in its segment, whose other tokens are not decoded.
    """
    segments = spark.read.parquet(path)
    spans = (segments.select("part", "start", segment_tokens().alias("tokens")).join(first_tokens(segments), "part")
             .withColumn("from", F.col("first") + F.col("start")).withColumn("to", F.col("from") + F.col("tokens")))
    shelves = F.explode(F.sequence(F.floor(F.col("from") / SEGMENT_TOKENS), F.floor((F.col("to") - 1) / SEGMENT_TOKENS)))
    asked = positions.select(F.col(f"`{position}`").cast("long").alias("position")).distinct()
    wanted = (asked.withColumn("shelf", F.floor(F.col("position") / SEGMENT_TOKENS)).join(spans.withColumn("shelf", shelves), "shelf")
              .where((F.col("position") >= F.col("from")) & (F.col("position") < F.col("to")))
              .groupBy("part", "start", "from").agg(F.collect_list("position").alias("positions")))  # at most a segment's tokens

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                tokens = [token_at(row["levels"], at - row["from"]) for at in row["positions"]]
                yield pa.RecordBatch.from_arrays([pa.array(row["positions"], pa.int64()), pa.array(tokens, pa.int64())], ["position", "token"])

    found = segments.select("part", "start", "levels").join(wanted, ["part", "start"])
    return found.select("from", "positions", "levels").mapInArrow(run, "position long, token long")


def document_token_files(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Writes all documents to token files in the shared checkpoint folder and reads them back.

    One row per document: doc_id, start, n_tokens (with the end id) and ids_crc32.
    """
    path = f"{checkpoint_root(spark)}/token-files-{uuid.uuid4()}"
    write_token_files(read_documents(spark, data_dir), path, tokenizer_path or tokenizer_file("word_bpe_49k.json"), end_id=2)
    return read_token_files(spark, path).select(F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
