"""Frequent phrases and how firmly their words belong together, by Toivonen's sampling method.

A sample proposes phrases.  One pass over all texts counts the proposed phrases and their negative border: those
not proposed whose parts all are.  If none of the border is frequent, nothing was missed.  Otherwise an expansion
pass counts the missed ones with all that they may be part of.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from flowlens.llm.shingles import PLACES, mixed
from flowlens.llm.texts import PART_ROWS, read_documents
from flowlens.workspace import materialize

#: Words of the longest phrase.
LONGEST = 5
#: Share of the documents that propose phrases.
SAMPLE = 1 / 16
#: Bits of the code that stands for a phrase of the border.  Two phrases with one code only make both be counted again.
CODE_BITS = 40
#: Bits of a filter for each phrase in it, and at most.
PHRASE_BITS, FILTER_BITS = 16, 1 << 30
#: Bytes of text that a task counts at a time.
PART_BYTES = 2 << 20
#: Rows of one batch of counts.
BATCH_ROWS = 50_000
#: A-Z in lower case, tabs as spaces, and marks that end a piece of text as line ends.
PLAIN = bytes(b + 32 if 65 <= b <= 90 else 32 if b == 9 else 10 if b in b".,;:!?\n\x0b\x0c\r" else b for b in range(256))
#: Columns of counted phrases; one of the border has a code in place of its words.
COUNTED = "lang string, phrase string, code long, n long"

#: Sets of phrases as bitmaps of bounded size.  They may hold others too, which only makes more be counted.
Filters = tuple[np.ndarray, ...]


def run_codes(words: list[bytes]) -> Iterator[np.ndarray]:
    """Codes of the runs of 1, 2, ... words from each word on."""
    codes = mixed(np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)))
    total = np.zeros(len(words), np.uint64)
    for width, place in enumerate(PLACES[:min(LONGEST, len(words))]):
        total = total[:len(words) - width] + codes[width:] * place
        yield mixed(total + np.uint64(width)) >> np.uint64(64 - CODE_BITS)


def code_filter(phrases: DataFrame) -> np.ndarray:
    """The bitmap of a table's ``code`` column, put together by Spark."""
    size = 1 << 15
    while size < min(FILTER_BITS, PHRASE_BITS * phrases.count()):
        size *= 2
    place = F.col("code") % size + 1
    parts = phrases.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bits = np.zeros(size >> 3, np.uint8)
    for part, content in ((r["part"] - 1, r["bits"]) for r in parts.collect()):  # 4 kB each, at most 128 MB
        bits[part << 12:(part + 1) << 12] = np.frombuffer(bytes(content), np.uint8)
    return bits


def held_by(filters: Filters, codes: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Which of the codes marked in ``among`` are in any of the filters."""
    held = np.zeros(len(codes), bool)
    at = np.flatnonzero(among)
    for bits in filters:
        place = codes[at] & np.uint64(8 * len(bits) - 1)
        held[at] |= (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
    return held


def runs_to_count(words: list[bytes], piece: np.ndarray, proposed: Filters, counted: Filters | None,
                  expand: bool) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of 1, 2, ... words: their length, their codes, which are proposed, and which form the border.

    A run is in the border if both parts that are one word shorter are proposed, but not the run itself.  What an
    earlier pass with the filters ``counted`` picked is left out.  ``expand`` treats the border as proposed, so
    that it has none.
    """
    known = np.ones(len(words) + 1, bool)
    before = np.full(len(words) + 1, counted is not None)
    for width, codes in enumerate(run_codes(words), start=1):
        n = len(codes)
        able = (piece[:n] == piece[width - 1:]) & known[:n] & known[1:n + 1]
        seen = able & before[:n] & before[1:n + 1]
        known, before = held_by(proposed, codes, able), held_by(counted or (), codes, seen)
        border = able & ~known & ~seen
        if expand:
            known, border = known | border, np.zeros(n, bool)
        yield width, codes, np.flatnonzero(known & ~before), np.flatnonzero(border)


def parts_of(text: bytes) -> Iterator[bytes]:
    """A text in parts of about ``PART_BYTES``, cut only where a piece ends."""
    first = 0
    while 0 <= (end := text.find(b"\n", first + PART_BYTES)):
        yield text[first:end]
        first = end
    yield text[first:]


def count_phrases(docs: DataFrame, support: int, proposed: Filters, counted: Filters | None = None, expand: bool = False) -> DataFrame:
    """Frequent ones among the runs that ``runs_to_count`` picks in texts (lang, text): lang, phrase, code, n.

    The empty phrase counts all words of a language, in the first pass.  Long texts are cut into parts between
    pieces, so a task's memory does not grow with a text.
    """
    filters = docs.sparkSession.sparkContext.broadcast((proposed, counted, expand))  # at most 128 MB a filter

    def count(lang: str, parts: list[bytes]) -> Iterator[pa.RecordBatch]:
        pieces = [piece.split() for piece in b"\n".join(parts).split(b"\n")]
        piece = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])
        words = list(chain.from_iterable(pieces))
        del pieces
        content = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = np.concatenate([[0], ends[:-1] + 1]) if words else ends
        phrases, counts = ([b""], [np.array([len(words)])]) if filters.value[1] is None else ([], [np.zeros(0, np.int64)])
        border, border_counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for width, codes, named, outside in runs_to_count(words, piece, *filters.value):
            _, first, n = np.unique(codes[named], return_index=True, return_counts=True)
            first = named[first]
            phrases += [content[s:e] for s, e in zip(starts[first].tolist(), ends[first + width - 1].tolist(), strict=True)]
            counts.append(n)
            for column, values in zip((border, border_counts), np.unique(codes[outside], return_counts=True), strict=True):
                column.append(values)
        codes = np.concatenate(border).astype(np.int64)
        texts = pa.concat_arrays([pa.array(phrases, pa.binary()).cast(pa.string()), pa.nulls(len(codes), pa.string())])
        counted = pa.RecordBatch.from_arrays([
            pa.array([lang] * len(texts), pa.string()), texts, pa.concat_arrays([pa.nulls(len(phrases), pa.int64()), pa.array(codes)]),
            pa.array(np.concatenate(counts + border_counts))], ["lang", "phrase", "code", "n"])
        for first in range(0, len(texts), BATCH_ROWS):
            yield counted.slice(first, BATCH_ROWS)

    def run(batches):
        waiting: dict[str, list[bytes]] = {}
        for batch in (b.slice(first, PART_ROWS) for b in batches for first in range(0, b.num_rows, PART_ROWS)):
            for lang, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                for part in parts_of(text.encode().translate(PLAIN)):
                    waiting.setdefault(lang, []).append(part)
                    if len(part) >= PART_BYTES:
                        yield from count(lang, waiting.pop(lang))
            held = {lang: sum(map(len, parts)) for lang, parts in waiting.items()}
            while sum(held.values()) > PART_BYTES:
                largest = max(held, key=held.get)
                del held[largest]
                yield from count(largest, waiting.pop(largest))
        for lang, parts in waiting.items():
            yield from count(lang, parts)

    sums = docs.select("lang", "text").mapInArrow(run, COUNTED).groupBy("lang", "phrase", "code").agg(F.sum("n").alias("n"))
    return materialize(sums.where((F.col("n") >= support) | (F.col("phrase") == "")))


def propose_phrases(sample: DataFrame, support: int) -> Filters:
    """Phrases that occur ``support`` times in a sample, found by growing the border one word at a time."""
    levels, found = (), []
    for _ in range(LONGEST):
        border = count_phrases(sample, support, levels, levels[:-1] if levels else None).where("code is not null")
        if border.isEmpty():
            break
        found.append(border)
        levels = (*levels, code_filter(border))
    return (code_filter(reduce(DataFrame.union, found)),) if found else ()


def frequent_phrases(docs: DataFrame, support: int, proposed: Filters = ()) -> DataFrame:
    """All phrases of up to five words with ``support`` occurrences in a language: lang, phrase, n.

    The first pass counts the proposed phrases by their words, and the border by codes alone.  Only if a code of the
    border is frequent, a second one counts the phrases behind such codes and everything these may be part of, so
    a third is never needed.
    """
    counts = count_phrases(docs, support, proposed)
    found = counts.where("phrase is not null").select("lang", "phrase", "n")
    missed = counts.where("phrase is null")
    if missed.isEmpty():
        return found
    more = count_phrases(docs, support, (*proposed, code_filter(missed)), proposed, expand=True)
    return found.union(more.select("lang", "phrase", "n"))


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", support: int = 100, best: int = 2000) -> DataFrame:
    """Phrases of 2 to 5 words that occur ``support`` times, ranked by how much more often than by chance.

    Per language: rank, phrase, a (occurrences), l and r (those of its parts at the weakest cut), n (all words)
    and score, floor(1000 * a * n / (l * r)).  A phrase that always stands within the same longer one is left out.
    The first ``best`` of each language are returned.  A null language is ``und``; null, empty and wordless
    texts hold no phrases.  Repeated rows count as often as they occur.
    """
    texts = docs.select(F.coalesce(F.col(f"`{lang}`"), F.lit("und")).alias("lang"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    proposed = propose_phrases(materialize(texts.sample(SAMPLE, seed=1)), max(2, math.ceil(support * SAMPLE / 2)))
    counts = frequent_phrases(texts, support, proposed)
    words = counts.where("phrase = ''").select("lang", F.col("n").alias("words"))

    phrases = counts.where(F.instr("phrase", " ") > 0).withColumn("parts", F.split("phrase", " "))
    size = F.size("parts")

    def part(first, length):
        return F.array_join(F.slice("parts", first, length), " ")

    longer = (phrases.where(size > 2)
              .select("lang", F.explode(F.array(part(F.lit(1), size - 1), part(F.lit(2), size - 1))).alias("phrase"), "n")
              .groupBy("lang", "phrase").agg(F.max("n").alias("within")))
    free = phrases.join(longer, ["lang", "phrase"], "left").where("within is null or within < n")
    cut = F.explode(F.sequence(F.lit(1), size - 1)).alias("cut")
    cuts = free.select("lang", "phrase", "parts", F.col("n").alias("a"), cut).select(
        "lang", "phrase", "a", "cut", part(F.lit(1), F.col("cut")).alias("left"), part(F.col("cut") + 1, size - F.col("cut")).alias("right"))
    left = counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r"))
    score = F.expr("(1000 * cast(a as decimal(17, 0)) * cast(words as decimal(17, 0))) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")
    weakest = (cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).join(words, "lang")
               .withColumn("score", score).groupBy("lang", "phrase")
               .agg(F.min(F.struct("score", "cut", "a", "l", "r", "words")).alias("w")).select("lang", "phrase", "w.*"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = weakest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("words").alias("n"), "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 firmest phrases of each language in ``documents``: lang, rank, phrase, a, l, r, n, score."""
    return collocations(read_documents(spark, data_dir))
