"""Importance resampling against a version that hashes each feature by itself."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np

from flowlens.llm.resampling import benchmark_like_documents, checksums, resample

LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    words = WORD.findall((text or "").translate(LOWER))
    runs = [" ".join(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10000 for r in runs]


def expected_draw(texts, target, min_words=20, percent=5):
    """doc_id: n_features, weight, score, rank."""
    measured = {k: features(t) for k, t in texts.items()}
    source = Counter(b for _, found in measured.values() for b in found)
    wanted = Counter(b for t in target for b in features(t)[1])
    s, t = source.total() + 10000, wanted.total() + 10000
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * s / ((source[b] + 1) * t))) for b in range(10000)]
    out = {}
    for key, (_, found) in measured.items():
        even = (int(hashlib.sha256(f"42:{key}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
        weight = sum(gain[b] for b in found)
        out[key] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log(even))), None]
    long_enough = sorted((k for k in texts if measured[k][0] >= min_words), key=lambda k: (-out[k][2], k))
    for rank, key in enumerate(long_enough[:percent * len(long_enough) // 100], start=1):
        out[key][3] = rank
    return out


def test_checksums_equal_one_by_one():
    content = bytes(range(256)) * 40
    lengths = np.array([0, 1, 5, 5, 300, 9000] * 12)
    starts = np.arange(len(lengths))
    assert checksums(content, starts, lengths).tolist() == [zlib.crc32(content[s:s + n]) for s, n in zip(starts, lengths, strict=True)]


def test_drawn_documents_equal_brute_force(spark, sf001, odd):
    for folder in (sf001, odd):
        texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).collect()}
        target = [r["text"] for r in spark.read.parquet(os.path.join(folder, "benchmark.parquet")).collect()]
        rows = benchmark_like_documents(spark, folder).collect()
        assert {r["doc_id"]: [r["n_features"], r["weight"], r["score"], r["rank"]] for r in rows} == expected_draw(texts, target)
        assert len(rows) == len(texts)


def test_draw_of_odd_rows(spark):
    texts = ["", None, "?!", "É x9 " * 3, "a" * 70_000 + " b", *(f"good word {i}" for i in range(40)), *["same text"] * 30]
    docs = spark.createDataFrame([(i, t, "mine", 1) for i, t in enumerate(texts)], "doc_id long, text string, range string, rank int")
    target = spark.createDataFrame([("good word",), (None,)], "text string")
    rows = resample(docs, target, min_words=2, percent=50).collect()
    expected = expected_draw(dict(enumerate(texts)), ["good word"], 2, 50)
    assert {r["doc_id"]: [r["n_features"], r["weight"], r["score"], r["rank"]] for r in rows} == expected
    repeated = resample(docs.union(docs).withColumn("doc_id", docs["doc_id"] * 0), target, min_words=1, percent=100)
    assert sorted(r["rank"] for r in repeated.collect() if r["rank"]) == list(range(1, 2 * 73 - 1))
    assert resample(docs.limit(0), target).count() == 0
    assert resample(docs, target.limit(0)).count() == len(texts)
