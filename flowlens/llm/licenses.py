"""Licence notices in texts, found through each text's own rarest licence words and their places."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.license_notices import FAMILIES, NOTICES, Notice
from flowlens.llm.texts import read_documents, whole_text

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Words by which a notice's later phrases may stand off their place, for numbering and small edits.
SLACK = 12
#: Words of each opening phrase, rarest first, whose places are looked up.
INDEXED_WORDS = 4


def words_of(text: str) -> Column:
    """Words of a text with A-Z in lower case: runs of digits, letters and characters beyond ASCII."""
    plain = F.trim(F.regexp_replace(F.translate(whole_text(text), CAPITALS, SMALL), NOT_WORD, " "))
    return F.when(plain == "", F.array().cast("array<string>")).otherwise(F.split(plain, " "))


def word_weights(docs: DataFrame, notices: Sequence[Notice], text: str = "text") -> dict[str, float]:
    """Inverse document frequency, over all documents, of every word in the notices."""
    known = sorted({w for n in notices for w in n.words})
    counts = (docs.select(F.explode(F.array_intersect(words_of(text), F.lit(known))).alias("word"))
              .groupBy("word").count().collect())
    found, total = {r["word"]: r["count"] for r in counts}, docs.count()
    return {w: math.log(1 + (1 + total) / (1 + found.get(w, 0))) for w in known}


def word_map(values: dict[str, object]) -> Column:
    """A constant map from words to values."""
    return F.create_map(*(F.lit(x) for pair in values.items() for x in pair))


def rare_words(weights: dict[str, float], indexed: Sequence[str]) -> Column:
    """A text's licence words with their places, best first: array of (weight, word, places).

    A word weighs its inverse document frequency, shared among its places in this text.
    """
    placed = F.transform(F.array_distinct(F.col("licence words")["word"]), lambda w: F.struct(
        w.alias("word"), F.filter("licence words", lambda h: h["word"] == w)["at"].alias("places")))
    idf = word_map({w: weights[w] for w in indexed})
    return F.sort_array(F.transform(placed, lambda h: F.struct(
        (idf[h["word"]] / F.size(h["places"])).alias("weight"), h["word"].alias("word"), h["places"].alias("places"))), asc=False)


def notice_places(notice: Notice, weights: dict[str, float]) -> Column:
    """Where ``notice`` is found: array of (label, phrase, start, score).

    The text's two best words of the opening phrase each say where the phrase would begin.  Where both
    agree, the phrase is compared in full, and the later phrases must follow within SLACK words of their
    place.  The score is the share of the notice's weight that stands around it.
    """
    (opening_at, opening), *later = notice.placed_phrases
    postings = word_map({w: [i for i, other in enumerate(opening) if other == w] for w in dict.fromkeys(opening)})
    own = F.filter("rare words", lambda h: h["word"].isin(opening))

    def starts(hit: Column) -> Column:
        return F.flatten(F.transform(postings[hit["word"]], lambda i: F.transform(hit["places"], lambda at: at - i)))

    def stands(phrase: list[str], at: Column) -> Column:
        return (at >= 0) & (F.slice("words", F.greatest(at, F.lit(0)) + 1, len(phrase)) == F.lit(phrase))

    def follows(phrase: list[str], place: Column) -> Column:
        return F.exists(F.sequence(place - SLACK, place + SLACK), lambda at: stands(phrase, at))

    def complete(start: Column) -> Column:
        found = stands(opening, start)
        for at, phrase in later:
            found &= follows(phrase, start + (at - opening_at))
        return found

    known = {w: weights[w] for w in notice.words}
    shares = word_map({w: weight / sum(known.values()) for w, weight in known.items()})

    def score(start: Column) -> Column:
        first = F.greatest(start - (opening_at + SLACK), F.lit(0))
        around = F.array_intersect(F.slice("words", first + 1, len(notice.words) + 2 * SLACK), F.lit(list(known)))
        return F.least(F.lit(1.0), F.aggregate(around, F.lit(0.0), lambda total, w: total + shares[w]))

    agreed = F.array_intersect(starts(F.get(own, F.lit(0))), starts(F.coalesce(F.get(own, F.lit(1)), F.get(own, F.lit(0)))))
    return F.transform(F.filter(agreed, complete), lambda s: F.struct(
        F.lit(notice.label).alias("label"), F.lit(notice.phrases[0]).alias("phrase"), s.alias("start"), score(s).alias("score")))


def find_notices(docs: DataFrame, notices: Sequence[Notice] = NOTICES, text: str = "text") -> DataFrame:
    """``docs`` with ``n_words`` and ``notices``, an array of (label, phrase, start, score).

    ``start`` counts words from 0.  Only texts that hold the rarest word of some opening phrase are searched
    by place.  A null or empty text has no words and no notices.  Input columns of the two names are replaced.
    """
    weights = word_weights(docs, notices, text)
    openings = [sorted(set(n.placed_phrases[0][1]), key=lambda w: (-weights[w], w)) for n in notices]
    rarest = sorted({words[0] for words in openings})
    indexed = sorted({w for words in openings for w in words[:INDEXED_WORDS]})
    docs = docs.drop("n_words", "notices", "words", "licence words", "rare words")
    none = F.array().cast("array<struct<label string, phrase string, start int, score double>>")
    placed = F.filter(F.transform("words", lambda w, i: F.struct(w.alias("word"), i.alias("at"))), lambda h: h["word"].isin(indexed))
    found = F.concat(*(F.coalesce(notice_places(n, weights), none) for n in notices))
    return (docs.withColumn("words", words_of(text))
            .withColumn("licence words", F.when(F.arrays_overlap("words", F.lit(rarest)), placed))
            .withColumn("rare words", rare_words(weights, indexed))
            .select(*(F.col(f"`{c}`") for c in docs.columns), F.size("words").cast("long").alias("n_words"),
                    F.when(F.size("rare words") > 0, found).otherwise(none).alias("notices")))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of every document.

    One row per document: doc_id, n_words; places of the four licence families' names (n_base, first_word,
    last_word, base_labels); labels (all licences found) and score (the best notice's).
    """
    families = [n.phrases[0] for n in FAMILIES]
    found = find_notices(read_documents(spark, data_dir).select("doc_id", "text"))
    named = found.withColumn("named", F.filter("notices", lambda n: n["phrase"].isin(families)))

    def labels(column: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.col(column)["label"])), ",")

    return named.select(
        "doc_id", "n_words", F.size("named").cast("long").alias("n_base"),
        F.array_min(F.col("named")["start"]).cast("long").alias("first_word"),
        F.array_max(F.col("named")["start"]).cast("long").alias("last_word"),
        labels("named").alias("base_labels"), labels("notices").alias("labels"),
        F.coalesce(F.array_max(F.col("notices")["score"]), F.lit(0.0)).alias("score"))
