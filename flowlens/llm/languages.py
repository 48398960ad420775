"""Language identification: averaged embeddings of hashed subwords under a linear softmax.

The model is trained by stochastic gradient descent on a bounded sample.  A text's embedding is the mean over
its subwords, and the softmax is linear, so scoring needs only one row of class weights per bucket.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from flowlens.llm.texts import read_documents, with_text_columns

#: Documents per language that the model learns from, at most.
SAMPLE = 500
#: log2 of the number of subword buckets, and lengths of subwords in bytes.
BUCKET_BITS, SUBWORDS = 13, (1, 2, 3, 4)
#: Embedding size, passes over the sample, documents a step and step size.
SIZE, PASSES, BATCH, STEP = 16, 12, 32, 0.5
#: One in so many sampled documents calibrates the scores instead of training the model.
CALIBRATED = 5
#: Accepted predictions are wrong at most this often on the calibration documents.
ERRORS = 0.01
#: What stands for the language of a text without letters.
UNKNOWN = "und"

LETTER = regex.compile(r"\p{L}")
#: ASCII letters and bytes beyond ASCII as they are, everything else as a space.
PLAIN = bytes(b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def subwords(text: str | None) -> np.ndarray:
    """Bucket of each subword of a text: runs of bytes within a word, its two ends marked by spaces."""
    words = (text or "").lower().encode("utf-8", "surrogatepass").translate(PLAIN).split()
    if not words:
        return np.zeros(0, np.uint32)
    content = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8).astype(np.uint32)
    space = content == 32
    found = []
    code = np.zeros(len(content), np.uint32)
    for length in range(1, max(SUBWORDS) + 1):
        if length > len(content):
            break
        code = code[:len(content) - length + 1] * np.uint32(256) + content[length - 1:]
        if length in SUBWORDS:
            inner = np.zeros(len(code), bool)  # a space may only stand at an end
            for place in range(1, length - 1):
                inner |= space[place:place + len(code)]
            mixed = (code ^ np.uint32(length * 0x9E3779B1 & 0xFFFFFFFF)) * np.uint32(0x85EBCA6B)
            mixed = (mixed ^ (mixed >> np.uint32(15))) * np.uint32(0xC2B2AE35)
            found.append((mixed >> np.uint32(32 - BUCKET_BITS))[~inner])
    return np.concatenate(found)


def shares(text: str | None) -> np.ndarray:
    """Share of each bucket among the subwords of a text; all 0 without any."""
    counts = np.bincount(subwords(text), minlength=1 << BUCKET_BITS).astype(np.float32)
    return counts / max(1.0, float(counts.sum()))


def softmax(logits: np.ndarray) -> np.ndarray:
    """Probabilities of each row."""
    raised = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """Languages, the weights of each bucket for them, their offsets, and the score from which to believe them."""

    languages: list[str]
    weights: np.ndarray
    offsets: np.ndarray
    accepted_from: float

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, its probability, and whether that passes the calibrated threshold."""
        if not self.languages or text is None or not LETTER.search(text):
            return UNKNOWN, 0.0, False
        chances = softmax(shares(text) @ self.weights + self.offsets)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best]), bool(chances[best] >= self.accepted_from)


def fit(features: np.ndarray, labels: np.ndarray, classes: int, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Weights per bucket and offsets of a softmax over averaged embeddings, by stochastic gradient descent.

    Rows of ``features`` are scaled to length 1 while training, since the shares of a long text are all small.
    """
    rng = np.random.default_rng(seed)
    scale = float(np.mean(np.linalg.norm(features, axis=1))) or 1.0
    embeddings = rng.normal(0, 0.1, (features.shape[1], SIZE)).astype(np.float32)
    output = rng.normal(0, 0.1, (SIZE, classes)).astype(np.float32)
    offsets = np.zeros(classes, np.float32)
    for done in range(PASSES):
        step = STEP * (1 - done / PASSES)
        order = rng.permutation(len(features))
        for rows in (order[first:first + BATCH] for first in range(0, len(order), BATCH)):
            inputs = features[rows] / scale
            hidden = inputs @ embeddings
            error = softmax(hidden @ output + offsets)
            error[np.arange(len(rows)), labels[rows]] -= 1
            error /= len(rows)
            back = error @ output.T
            output -= step * hidden.T @ error
            offsets -= step * error.sum(axis=0)
            embeddings -= step * inputs.T @ back
    return embeddings @ output / scale, offsets


def calibrate(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Factor for the logits by which the mean score equals the accuracy, and the score from which to believe one.

    The accuracy counts one right and one wrong document more, so that a faultless sample gives no certainty.
    """
    right = (np.count_nonzero(logits.argmax(axis=1) == labels) + 1) / (len(labels) + 2)
    factor = min(2.0 ** np.arange(-8, 5, 0.25), key=lambda f: abs(float(softmax(logits * f).max(axis=1).mean()) - right))
    chances = softmax(logits * factor)
    scores, wrong = chances.max(axis=1), chances.argmax(axis=1) != labels
    order = np.argsort(-scores, kind="stable")
    good = np.flatnonzero(np.cumsum(wrong[order]) <= ERRORS * np.arange(1, len(order) + 1))
    return float(factor), float(scores[order][good[-1]]) if len(good) else 1.0


def learn_languages(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang") -> LanguageModel:
    """Trains the model on at most 500 documents of each language, chosen by a hash of their key.

    Rows without a key, text or language are left out; of rows that repeat a key, one is used.  The sampled
    texts reach the driver as bucket shares of a fixed size.  Without labelled rows the model knows no language.
    """
    usable = labelled.select(F.col(f"`{key}`").alias("id"), F.col(f"`{text}`").alias("text"), F.col(f"`{lang}`").alias("lang")).dropna()
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id"))
    chosen = usable.select("id", "lang").withColumn("place", place).where(F.col("place") <= SAMPLE).select("id").distinct()
    sample = usable.join(F.broadcast(chosen), "id").groupBy("id").agg(F.min(F.struct("lang", "text")).alias("one")).select("id", "one.*")

    def measure(texts):
        found = [np.unique(subwords(t), return_counts=True) for t in texts]
        return [[b.astype(np.int32) for b, _ in found], [c.astype(np.int32) for _, c in found]]

    rows = with_text_columns(sample, measure, "buckets array<int>, counts array<int>", carry=["id", "lang"]).toArrow().sort_by("id")
    names = rows.column("lang").to_pylist()
    languages = sorted(set(names))
    labels = np.array([languages.index(n) for n in names], np.int64)
    features = np.zeros((len(names), 1 << BUCKET_BITS), np.float32)
    for row, buckets, counts in zip(features, rows.column("buckets"), rows.column("counts"), strict=True):
        row[buckets.values.to_numpy()] = counts.values.to_numpy()
        row /= max(1.0, float(row.sum()))
    if not languages:
        return LanguageModel([], np.zeros((1 << BUCKET_BITS, 0)), np.zeros(0), 1.0)
    held = np.arange(len(names)) % CALIBRATED == CALIBRATED - 1
    weights, offsets = fit(features[~held], labels[~held], len(languages))
    factor, accepted_from = calibrate(features[held] @ weights + offsets, labels[held]) if held.any() else (1.0, 1.0)
    return LanguageModel(languages, (weights * factor).astype(np.float32), offsets * factor, accepted_from)


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text", carry: Sequence[str] | None = None) -> DataFrame:
    """``docs`` with lang_pred, score (its probability) and accepted, judged by the whole text.

    A null text, or one without a letter, is ``und`` with score 0.  A prediction below the calibrated threshold
    is kept but not accepted.  Input columns of these names are replaced; ``carry`` lists those to keep.
    """
    def measure(texts):
        return [list(column) for column in zip(*map(model.predict, texts), strict=True)]

    return with_text_columns(docs, measure, "lang_pred string, score double, accepted boolean", text, carry)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicts the language of every document from its text, learnt from two thirds of the labelled ones.

    One row per document: doc_id, held_out (its label was not used, by a checksum of doc_id), lang_pred, score
    and accepted.
    """
    docs = read_documents(spark, data_dir).select("doc_id", "text", "lang")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3 == 1
    model = learn_languages(docs.where(~held_out))
    found = identify_languages(docs, model, carry=["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")
