"""Importance resampling: draws documents whose n-grams look like those of a target collection.

Features are hashed by CRC-32, many at a time: distinct features of equal length form the columns of a byte
matrix, and one step updates the checksums of all of them by one more byte.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from flowlens.llm.texts import PART_ROWS, read_documents, with_text_columns
from flowlens.workspace import materialize

#: Buckets of the hashed features, and words of the longest feature.
BUCKETS, LONGEST = 10_000, 3
#: Bytes of one matrix of features.
MATRIX_BYTES = 1 << 22
#: Equally long features from which a matrix is worth its overhead.
MATRIX_FEATURES = 8
#: Digits, letters in lower case and bytes beyond ASCII; everything else as a space.
PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def checksum_steps() -> np.ndarray:
    """What each value of a checksum's last byte adds when it is shifted out (CRC-32, reflected polynomial)."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = (steps >> np.uint32(1)) ^ np.where(steps & np.uint32(1), np.uint32(0xEDB88320), np.uint32(0))
    return steps


STEPS = checksum_steps()


def checksums(content: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of each slice of ``content``, computed together for slices of equal length."""
    data = np.frombuffer(content, np.uint8)
    found = np.zeros(len(starts), np.uint32)
    order = np.argsort(lengths, kind="stable")
    for alike in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        if len(alike) < MATRIX_FEATURES:
            found[alike] = [zlib.crc32(content[s:s + n]) for s, n in zip(starts[alike], lengths[alike], strict=True)]
            continue
        length = int(lengths[alike[0]])
        step = max(MATRIX_FEATURES, MATRIX_BYTES // max(1, length))
        for part in (alike[first:first + step] for first in range(0, len(alike), step)):
            state = np.full(len(part), 0xFFFFFFFF, np.uint32)
            for column in data[starts[part] + np.arange(length)[:, None]]:
                state = STEPS[state.astype(np.uint8) ^ column] ^ (state >> np.uint32(8))
            found[part] = ~state
    return found


def text_features(texts: Sequence[str | None]) -> tuple[np.ndarray, Iterator[tuple[np.ndarray, np.ndarray]]]:
    """Number of words of each text, and for runs of 1, 2, ... words the text and the bucket of each run.

    Each distinct run of the batch is hashed once.
    """
    split = [(t or "").encode("utf-8", "surrogatepass").translate(PLAIN).split() for t in texts]
    counts = np.array([len(words) for words in split], np.int64)

    def runs() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        words = list(chain.from_iterable(split))
        number = {word: i for i, word in enumerate(set(words))}
        ids = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(lengths + 1) - lengths - 1
        text_of = np.repeat(np.arange(len(texts)), counts)
        content = b" ".join(words)
        run = ids
        for width in range(1, min(LONGEST, len(words)) + 1):
            last = width - 1
            if last:
                run = run[:-1] * len(number) + ids[last:]
            _, first, run = np.unique(run, return_index=True, return_inverse=True)
            crc = checksums(content, starts[first], starts[first + last] + lengths[first + last] - starts[first])
            within = text_of[:len(run)] == text_of[last:]
            yield text_of[:len(run)][within], (crc % np.uint32(BUCKETS))[run[within]]

    return counts, runs()


def bucket_counts(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(batches):
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for first in range(0, batch.num_rows, PART_ROWS):
                for _, buckets in text_features(batch.column(0).slice(first, PART_ROWS).to_pylist())[1]:
                    total += np.bincount(buckets, minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], ["bucket", "n"])

    counts = docs.select(F.col(f"`{text}`")).mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(BUCKETS, np.int64)
    for row in counts.collect():  # at most one row a bucket
        total[row["bucket"]] = row["n"]
    return total


def bucket_gains(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target and in the source, floored."""
    t_all, s_all = float(target.sum()) + BUCKETS, float(source.sum()) + BUCKETS
    ratios = (target + 1.0) * s_all / ((source + 1.0) * t_all)
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def weigh_documents(docs: DataFrame, target: DataFrame, text: str = "text", carry: Sequence[str] | None = None) -> DataFrame:
    """``docs`` with n_words, n_features and weight, the sum of the gains of all features.

    A text that is null, empty or without words has no features and weight 0.  Input columns of the three
    names are replaced; ``carry`` lists those to keep (default: all).
    """
    gains = bucket_gains(bucket_counts(target, text), bucket_counts(docs, text))

    def measure(texts):
        counts, runs = text_features(texts)
        weight = np.zeros(len(texts), np.int64)
        features = np.zeros(len(texts), np.int64)
        for text_of, buckets in runs:
            features += np.bincount(text_of, minlength=len(texts))
            weight += np.bincount(text_of, gains[buckets], len(texts)).astype(np.int64)
        return [counts, features, weight]

    return with_text_columns(docs, measure, "n_words long, n_features long, weight long", text, carry)


def random_gain(key: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, fixed by the key and the seed: the largest sums of it and log weights are a
    draw without replacement by weight."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"), 256)
    even = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(even)))


def rank_best(scored: DataFrame, key: str, allowed: Column, percent: int) -> DataFrame:
    """``scored`` (with ``score``) and ``rank``, from 1, of the best ``percent`` of the allowed rows; null for the rest.

    Ties go to the smaller key; rows that repeat a key and a score are ranked in any order.  Rows are put into
    ranges of the ranking, so no task sorts them all.
    """
    order = [F.col("allowed").desc(), F.col("score").desc(), F.col(f"`{key}`").asc_nulls_last()]
    ranges = materialize(scored.withColumn("allowed", allowed).repartitionByRange(*order).withColumn("range", F.spark_partition_id()))
    sizes = ranges.groupBy("range").agg(F.count("*").alias("rows"), F.count_if("allowed").alias("allowed rows"))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.partitionBy()
    before = sizes.select("range", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"),
                          F.floor(F.sum("allowed rows").over(everywhere) * percent / 100).alias("drawn"))
    place = F.row_number().over(Window.partitionBy("range").orderBy(*order)) + F.col("before")
    ranked = ranges.join(F.broadcast(before), "range").withColumn("rank", place.cast("long"))  # one row a range
    return ranked.withColumn("rank", F.when(F.col("rank") <= F.col("drawn"), F.col("rank"))).select(*scored.columns, "rank")


def resample(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 5,
             min_words: int = 20, seed: int = 42, carry: Sequence[str] | None = None) -> DataFrame:
    """Draws ``percent`` of the documents with at least ``min_words`` words, likelier ones for the target first.

    Adds n_words, n_features, weight, score (weight plus noise fixed by the key) and rank, null for documents
    that are not drawn.  Input columns of these names are replaced.  An empty table stays empty; with an empty
    target, documents of rare features weigh most.
    """
    kept = [c for c in (docs.columns if carry is None else carry) if c.lower() not in ("score", "rank", "allowed", "range")]
    weighed = materialize(weigh_documents(docs, target, text, kept))
    scored = weighed.withColumn("score", F.col("weight") + random_gain(F.col(f"`{key}`"), seed))
    return rank_best(scored, key, F.col("n_words") >= min_words, percent)


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draws 5 % of the documents, so that their n-grams resemble those of the ``benchmark`` table.

    One row per document: doc_id, n_features, weight, score and rank (null if not drawn).
    """
    target = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    drawn = resample(read_documents(spark, data_dir), target, carry=["doc_id"])
    return drawn.select(F.col("doc_id").cast("long").alias("doc_id"), "n_features", "weight", "score", "rank")
