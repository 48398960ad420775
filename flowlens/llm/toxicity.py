"""Toxic passages: maximal segments of word log-odds, judged by their extreme-value distribution."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.shingles import mixed, shingle_set
from flowlens.llm.texts import read_documents, with_text_columns
from flowlens.workspace import materialize

#: Labelled documents that the word list is learnt from, about; a larger table is sampled by id.
LABELLED_DOCUMENTS = 200_000
#: Weight of the Dirichlet prior, in words.
PRIOR_WORDS = 10_000
#: Standard errors by which a word's log-odds must exceed 0, and are lowered.
CAUTION = 1.64
#: What a word outside the list takes from a passage.
DRIFT = 0.5
#: Distinct words that a task counts before it hands the counts on.
COUNTED_WORDS = 300_000
#: Each number puts the shingles into another order, to compare documents by the first one.
ORDERS = np.arange(1, 9, dtype=np.uint64)
#: Parts of a document in which near copies share its weight.
PARTS = 1_000_000
#: ASCII letters in lower case, everything else in ASCII as a space.
PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def plain_words(text: str | None) -> list[bytes]:
    """Words of a text in UTF-8: runs of letters and characters beyond ASCII, A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").translate(PLAIN).split()


@dataclass(frozen=True)
class ToxicWords:
    """The model: log-odds of toxic words, and the rate of chance passages per word of clean text."""

    weights: dict[bytes, float]
    chance: float


def passages(words: Sequence[bytes], weights: dict[bytes, float]) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments as (first word, end, score), in one linear scan.

    Each candidate remembers the nearest earlier one whose left total is lower, so no candidate is
    passed twice.
    """
    found: list[tuple[int, int, float, float, int]] = []  # first, end, total before, total after, lower one
    total, reached = 0.0, 0
    for at, word in enumerate(words):
        if (weight := weights.get(word)) is None:
            continue
        total -= DRIFT * (at - reached)
        first, left, total, reached = at, total, total + weight, at + 1
        lower = len(found) - 1
        while True:
            while lower >= 0 and found[lower][2] >= left:
                lower = found[lower][4]
            if lower < 0 or found[lower][3] >= total:
                break
            first, _, left, _, before = found[lower]
            del found[lower:]
            lower = before
        found.append((first, at + 1, left, total, lower))
    return [(first, end, right - left) for first, end, left, right, _ in found]


def toxicity(words: Sequence[bytes], model: ToxicWords) -> tuple[float, list[tuple[int, int, float]]]:
    """Score from 0 to 1, and the passages that clean text of this length would hardly hold.

    By the extreme-value law for segment scores, clean text of n words holds about
    chance * n * exp(-s) passages of score s or more.
    """
    found = passages(words, model.weights)
    expected = model.chance * len(words)
    significant = [p for p in found if expected * math.exp(-p[2]) < 0.5]
    best = max((p[2] for p in found), default=0.0)
    return math.exp(-expected * math.exp(-best)) * -math.expm1(-best), significant


def with_shares(labelled: DataFrame) -> DataFrame:
    """``text``, ``toxic`` and ``share`` of each document with words: PARTS, divided among the documents like it.

    Near copies so count as about one document together; otherwise the words of a much copied one would seem to
    mark its label.  Two documents begin with the same shingle in as many of the ORDERS as they are similar, on
    average.  A share is the mean over the orders of one over the number of documents with the same beginning, so
    documents that merely have a passage in common keep most of their weight.
    """
    def beginnings(texts):
        return [[[int(mixed(s ^ order).min()) >> 1 for order in ORDERS] if len(s := shingle_set(t)) else None for t in texts]]

    marked = with_text_columns(labelled.select("text", "toxic"), beginnings, "beginnings array<long>").where("beginnings is not null")
    alike = materialize(marked.groupBy("beginnings").agg(F.count("*").alias("n")))
    each = alike.select("beginnings", "n", F.posexplode("beginnings").alias("order", "first"))
    crowds = each.groupBy("order", "first").agg(F.sum("n").alias("crowd"))
    share = F.ceil(PARTS * F.avg(1 / F.col("crowd"))).alias("share")
    return marked.join(each.join(crowds, ["order", "first"]).groupBy("beginnings").agg(share), "beginnings").drop("beginnings")


def word_counts(labelled: DataFrame) -> DataFrame:
    """Shares of the toxic and of the clean documents with each word, added up: word, toxic, clean."""
    schema = "word binary, toxic long, clean long"

    def batch(counts) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.binary()), *(pa.array([c[k] for c in counts.values()], pa.int64()) for k in (1, 0))],
            ["word", "toxic", "clean"])

    def count(batches):
        counts: dict[bytes, list[int]] = defaultdict(lambda: [0, 0])
        for part in batches:
            for content, label, share in zip(*(c.to_pylist() for c in part.columns), strict=True):
                for word in set(plain_words(content)):
                    counts[word][label] += share
                if len(counts) >= COUNTED_WORDS:
                    yield batch(counts)
                    counts.clear()
        yield batch(counts)

    return (labelled.select("text", "toxic", "share").mapInArrow(count, schema)
            .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))


def learn_toxic_words(labelled: DataFrame, text: str = "text", toxic: str = "toxic") -> ToxicWords:
    """Learns from labelled documents which words mark toxic ones.

    A word's log-odds between toxic and clean documents are shrunk by a Dirichlet prior with the word's
    overall share, and lowered by their uncertainty.  Only words that stay above 0 are kept.  The prior
    asks for a minimal share of all words, which bounds their number whatever the vocabulary.  Without
    toxic or clean documents no word is toxic.
    """
    labelled = labelled.where(F.col(toxic).isNotNull()).select(F.col(text).alias("text"), (F.col(toxic) == 1).cast("int").alias("toxic"))
    labelled = with_shares(labelled).persist()
    counts = word_counts(labelled).persist()
    sums = counts.agg(F.sum("toxic"), F.sum("clean")).first()
    n_toxic, n_clean = ((v or 0) / PARTS for v in sums)
    if not n_toxic or not n_clean:
        labelled.unpersist()
        counts.unpersist()
        return ToxicWords({}, 1.0)
    hot, cold = F.col("toxic") / PARTS, F.col("clean") / PARTS
    prior = PRIOR_WORDS * (hot + cold) / (n_toxic + n_clean)
    hot, cold = hot + prior, cold + prior
    odds = F.log(hot / (n_toxic + PRIOR_WORDS - hot)) - F.log(cold / (n_clean + PRIOR_WORDS - cold))
    kept = counts.select("word", (odds - CAUTION * F.sqrt(1 / hot + 1 / cold)).alias("weight")).where("weight > 0").collect()
    counts.unpersist()
    weights = {bytes(r["word"]): r["weight"] for r in kept}

    def rarity(texts):
        scaled = []
        for words in map(plain_words, texts):
            best = max((p[2] for p in passages(words, weights)), default=0.0)
            scaled.append(len(words) * math.exp(-best))
        return [scaled]

    clean = with_text_columns(labelled.where("toxic = 0"), rarity, "scaled double", carry=["share"])
    mean = clean.agg(F.sum(F.col("scaled") * F.col("share")) / F.sum("share")).first()[0]
    labelled.unpersist()
    return ToxicWords(weights, 1 / max(mean or 1.0, 1.0))


def score_toxicity(docs: DataFrame, model: ToxicWords, text: str = "text", carry: Sequence[str] | None = None) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``passages``, the significant toxic ones as (first, end, score) in words.

    A null, empty or wordless text scores 0.  Input columns of the two names are replaced; ``carry`` lists
    those to keep (default: all).
    """
    def measure(texts):
        scored = [toxicity(plain_words(t), model) for t in texts]
        return [[s for s, _ in scored], [[dict(zip(("first", "end", "score"), p, strict=True)) for p in found] for _, found in scored]]

    return with_text_columns(docs, measure, "score double, passages array<struct<first int, end int, score double>>", text, carry)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from two thirds of the labelled ones.

    One row per document: doc_id, held_out (its label was not used, by a checksum of doc_id), score and
    predicted (1 from a score of 0.7).
    """
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3 == 1
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet").select("doc_id", "toxic").where(~held_out)
    share = min(1.0, LABELLED_DOCUMENTS / max(1, labels.count()))
    sample = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * share)
    model = learn_toxic_words(docs.join(F.broadcast(sample), "doc_id"))
    scored = score_toxicity(docs, model, carry=["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
