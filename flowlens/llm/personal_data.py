"""Personal data in texts: known forms, and identifiers found through the words that precede them."""

from __future__ import annotations

import re
import string
import zlib
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.texts import read_documents, with_text_columns
from flowlens.workspace import materialize

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = set(string.ascii_letters + string.digits + "._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: What may be an identifier of a form not known: a word of letters, digits and dashes.
CODE = re.compile(r"(?<![A-Za-z0-9])[A-Za-z0-9](?:[A-Za-z0-9-]*[A-Za-z0-9])?(?![A-Za-z0-9])")
CODE_DIGITS = 5
CUE = re.compile(r"[0-9@]")
WORD = re.compile(r"\S+")
#: Rounds in which patterns and identifiers score each other before trusted patterns add to the seeds.
ROUNDS = 3
#: Distinct identifiers a pattern needs, however large the table.
PATTERN_SUPPORT = 3
#: Bits of the filter that stands for all patterns while texts are read.
FILTER_BITS = 1 << 27
#: Words after patterns that a task holds before it hands them on.
HELD_WORDS = 300_000
#: Texts with learnt patterns up to which these are sent to every task; more are joined by a shuffle.
SENT_TEXTS = 100_000
#: Share of good identifiers in all that follows a pattern, from which it is trusted.
CONFIDENCE = 0.5

#: Start, end and kind.
Span = tuple[int, int, str]
SPANS = "array<struct<start long, end long, kind string, by_context boolean>>"


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def emails(text: str) -> Iterator[Span]:
    """Addresses, each from the first character that may belong to it."""
    reached = 0
    for domain in DOMAIN.finditer(text):
        start = domain.start()
        while start > reached and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < domain.start():
            yield start, domain.end(), "email"
            reached = domain.end()


def known_forms(text: str) -> list[Span]:
    """Spans (start, end, kind) of e-mail and IP addresses, card and phone numbers, by start and kind."""
    if not CUE.search(text):
        return []
    found = list(emails(text)) if "@" in text else []
    found += [(*m.span(), "ip") for m in IP.finditer(text) if all(len(p) <= 3 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in m[0].split(".")))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(digits := m[0].replace(" ", "").replace("-", "")) <= 19 and luhn(digits):
            found.append((*m.span(), "card"))
    if "+" in text:
        found += [(*m.span(), "phone") for m in PHONE.finditer(text) if 9 <= sum(c in string.digits for c in m[0]) <= 15]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def pattern_before(text: str, start: int) -> str | None:
    """The two words that precede ``start`` on its line, in lower case."""
    words = text[max(0, start - 80):start].rpartition("\n")[2].split()
    return " ".join(words[-2:]).lower() if len(words) >= 2 and text[start - 1].isspace() else None


def unknown_codes(text: str, known: Sequence[Span]) -> Iterator[tuple[int, int]]:
    """Words that look like identifiers, outside the known spans."""
    reached, ahead = 0, iter([*known, (len(text) + 1, len(text) + 1, "")])
    start, end, _ = next(ahead)
    for code in CODE.finditer(text):
        while end <= code.start():
            reached = max(reached, end)
            start, end, _ = next(ahead)
        if code.start() >= reached and code.end() <= start and sum(c in string.digits for c in code[0]) >= CODE_DIGITS:
            yield code.span()


def all_spans(text: str, patterns: dict[str, str]) -> list[tuple[int, int, str, bool]]:
    """Known forms, and the identifiers that follow a learnt pattern, with the pattern's kind and True."""
    known = known_forms(text)
    spans = [(*s, False) for s in known]
    if patterns and CUE.search(text):
        spans += [(s, e, patterns[p], True) for s, e in unknown_codes(text, known) if (p := pattern_before(text, s)) in patterns]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def identifiers(text: str) -> list[tuple[str, int, int, str | None]]:
    """What follows a pattern and is an identifier: pattern, start, end and kind (None if of no known form)."""
    if not CUE.search(text):
        return []
    known = known_forms(text)
    spans = [*known, *((s, e, None) for s, e in unknown_codes(text, known))]
    return [(p, s, e, k) for s, e, k in spans if (p := pattern_before(text, s))]


class PatternFilter:
    """Bounds on the identifiers of each pattern in a table (pattern, n), in a fixed amount of memory.

    Level k holds the patterns with 4 ** k identifiers or more.  Hashes may clash, which only raises a bound.
    """

    def __init__(self, patterns: DataFrame) -> None:
        place = F.pmod(F.crc32(F.col("pattern").cast("binary")), F.lit(FILTER_BITS)) + 1
        levels = F.sequence(F.lit(0), F.floor(F.log2("n") / 2 + 1e-9).cast("int"))
        parts = (patterns.select(place.alias("place"), F.explode(levels).alias("level"))
                 .groupBy("level", F.bitmap_bucket_number("place").alias("part"))
                 .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).collect())
        self.parts = {(r["level"], r["part"] - 1): bytes(r["bits"]) for r in parts}

    def below(self, pattern: str) -> int:
        """A number that the pattern's identifiers do not reach; 0 if it is not in the table."""
        place, level = zlib.crc32(pattern.encode()) % FILTER_BITS, 0
        while (part := self.parts.get((level, place >> 15))) and part[place >> 3 & 4095] >> (place & 7) & 1:
            level += 1
        return 4 ** level if level else 0


def text_key(text: str) -> Column:
    """Digest that stands for a text in joins."""
    return F.sha2(F.col(f"`{text}`").cast("binary"), 256).alias("text key")


def patterns_in_texts(docs: DataFrame, text: str) -> DataFrame:
    """Patterns and the identifiers after them in each distinct text: text key, pattern, identifier, kind (null if unknown)."""
    def edges(texts):
        return [[[{"pattern": p, "identifier": t[s:e], "kind": k} for p, s, e, k in identifiers(t or "")] for t in texts]]

    keyed = docs.select(text_key(text), F.col(f"`{text}`").alias("text"))
    found = with_text_columns(keyed, edges, "edges array<struct<pattern string, identifier string, kind string>>", carry=["text key"])
    return found.select("text key", F.inline("edges")).distinct()


def other_words(text: str, wanted: Callable[[str], bool]) -> set[tuple[str, str]]:
    """Wanted patterns with each word after them that begins no identifier there; "" is the end of a line."""
    found = set()
    for line in text.lower().split("\n"):
        words = line.split()
        pairs = map(" ".join, zip(words, words[1:], strict=False))
        found.update((p, w) for p, w in zip(pairs, [*words[2:], ""], strict=False) if wanted(p))
    if any(CUE.search(w) for _, w in found):
        found.difference_update((p, WORD.match(text, s)[0].lower()) for p, s, _, _ in identifiers(text))
    return found


def other_contexts(docs: DataFrame, patterns: PatternFilter, text: str) -> DataFrame:
    """How many distinct words other than identifiers follow each pattern: pattern, others, hopeless.

    A pattern is hopeless once so many are found that it could not be trusted if all its identifiers were
    good.  Its other words are then no longer needed, and ``others`` is too low.
    """
    def find(batches):
        found: dict[str, set[str]] = {}
        hopeless: set[str] = set()
        held = 0

        def batch() -> pa.RecordBatch:
            rows = [(p, w) for p, words in found.items() for w in words]
            return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.string()) for k in (0, 1)], ["pattern", "word"])

        def wanted(pattern: str) -> bool:
            return patterns.below(pattern) > 0 and pattern not in hopeless

        for part in batches:
            for content in part.column(0).to_pylist():
                for pattern, word in other_words(content or "", wanted):
                    if pattern in hopeless:
                        continue
                    words = found.setdefault(pattern, set())
                    held -= len(words)
                    words.add(word)
                    if len(words) > patterns.below(pattern) * (1 / CONFIDENCE - 1):
                        hopeless.add(pattern)
                        words = found[pattern] = {None}
                    held += len(words)
            if held > HELD_WORDS:
                yield batch()
                found.clear()
                held = 0
        yield batch()

    found = docs.select(F.col(f"`{text}`")).mapInArrow(find, "pattern string, word string")
    return found.distinct().groupBy("pattern").agg(F.count("word").alias("others"), F.bool_or(F.isnull("word")).alias("hopeless"))


def score_identifiers(graph: DataFrame, seeds: DataFrame, patterns: DataFrame) -> DataFrame:
    """Best score of each identifier, its own as a seed or that of a pattern, with the kind: identifier, score, known, kind."""
    found = graph.join(patterns, "pattern").select("identifier", F.col("trust").alias("score"), F.lit(False).alias("known"), "kind")
    best = seeds.unionByName(found).groupBy("identifier").agg(F.max(F.struct("score", "known", "kind")).alias("best"))
    return best.select("identifier", "best.*")


def score_patterns(graph: DataFrame, seeds: DataFrame) -> DataFrame:
    """Trust in each pattern that seeds lead to: pattern, trust, kind.

    A pattern scores the share of good identifiers in all that follows it, and takes the kind that most of
    them have.  An identifier scores as its best pattern.  Both are computed in turn.
    """
    scores = seeds
    for left in reversed(range(ROUNDS)):
        votes = (graph.join(scores, "identifier").groupBy("pattern", "kind")
                 .agg(F.sum("score").alias("votes"), F.max("contexts").alias("contexts")))
        patterns = votes.groupBy("pattern").agg((F.sum("votes") / F.max("contexts")).alias("trust"),
                                                F.max_by("kind", F.struct("votes", "kind")).alias("kind"))
        if left:
            scores = score_identifiers(graph, seeds, patterns)
    return patterns


def trusted_patterns(docs: DataFrame, found: DataFrame, text: str) -> DataFrame:
    """Patterns that reliably announce an identifier: pattern, kind.  ``found`` holds the patterns in the texts of ``docs``.

    Identifiers of known form are the first seeds.  Those that follow a trusted pattern become seeds too, with
    its kind, until no further pattern earns trust.  What follows a pattern counts once however often it is
    repeated, so copied texts and lines change no score.  A pattern that identifiers follow too seldom to ever
    earn trust vouches for none.
    """
    edges = found.groupBy("pattern", "identifier").agg(F.max("kind").alias("kind"))
    frequent = materialize(edges.groupBy("pattern").agg(F.count("*").alias("n")).where(F.col("n") >= PATTERN_SUPPORT))
    if frequent.isEmpty():
        return frequent.select("pattern", F.lit("").alias("kind"))
    others = other_contexts(docs, PatternFilter(frequent), text)
    contexts = (frequent.join(others, "pattern", "left").where("hopeless is null or not hopeless")
                .select("pattern", "n", (F.col("n") + F.coalesce("others", F.lit(0))).alias("contexts"))
                .where(F.col("n") >= CONFIDENCE * F.col("contexts")).drop("n"))
    graph = materialize(edges.join(contexts, "pattern"))
    seeds = (graph.where("kind is not null").groupBy("identifier")
             .agg(F.lit(1.0).alias("score"), F.lit(True).alias("known"), F.max("kind").alias("kind")))
    graph, trusted = graph.drop("kind"), 0
    while True:
        patterns = materialize(score_patterns(graph, seeds).where(F.col("trust") >= CONFIDENCE))
        before, trusted = trusted, patterns.count()
        if trusted <= before:
            return patterns.select("pattern", "kind")
        seeds = materialize(score_identifiers(graph, seeds, patterns))


def learn_patterns(docs: DataFrame, text: str = "text") -> dict[str, str]:
    """All trusted patterns with their kinds, to look at."""
    found = materialize(patterns_in_texts(docs, text))
    return {r["pattern"]: r["kind"] for r in trusted_patterns(docs, found, text).collect()}


def with_patterns(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` with ``text and patterns``: each text, and the trusted patterns before its unknown codes with their kinds."""
    found = materialize(patterns_in_texts(docs, text))
    trusted = trusted_patterns(docs, found, text)
    learnt = materialize(found.where("kind is null").select("text key", "pattern").join(trusted, "pattern").groupBy("text key")
                         .agg(F.map_from_entries(F.collect_set(F.struct("pattern", "kind"))).alias("learnt patterns")))
    if learnt.count() <= SENT_TEXTS:
        learnt = F.broadcast(learnt)
    both = F.struct(F.col(f"`{text}`").alias("text"), F.col("learnt patterns").alias("patterns"))
    return docs.select("*", text_key(text)).join(learnt, "text key", "left").withColumn("text and patterns", both)


def find_personal_data(docs: DataFrame, text: str = "text", carry: Sequence[str] | None = None) -> DataFrame:
    """``docs`` with ``spans``, an array of (start, end, kind, by_context) in code points, end exclusive.

    A null or empty text has none.  An input column named ``spans`` is replaced; ``carry`` lists the columns
    to keep (default: all).
    """
    def measure(rows):
        names = ("start", "end", "kind", "by_context")
        return [[[dict(zip(names, s, strict=True)) for s in all_spans(r["text"] or "", dict(r["patterns"] or ()))] for r in rows]]

    return with_text_columns(with_patterns(docs, text), measure, f"spans {SPANS}", "text and patterns", docs.columns if carry is None else carry)


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind in angle brackets.

    Of overlapping spans the first decides the name, and all are removed.  A null text stays null.
    """
    def clean(content: str | None, patterns: dict[str, str]) -> str | None:
        if not content or not (spans := all_spans(content, patterns)):
            return content
        parts, reached = [], 0
        for start, end, kind, _ in spans:
            if start >= reached:
                parts += [content[reached:start], f"<{kind}>"]
            reached = max(reached, end)
        return "".join([*parts, content[reached:]])

    def measure(rows):
        return [[clean(r["text"], dict(r["patterns"] or ())) for r in rows]]

    cleaned = with_text_columns(with_patterns(docs, text), measure, f"`{text}` string", "text and patterns", docs.columns)
    return cleaned.select(*(F.col(f"`{c}`") for c in docs.columns))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document.

    One row per document: doc_id, the numbers of e-mail and IP addresses, card and phone numbers of known
    form, base_sha256 (of their spans as kind:start:end) and spans (those and the ones found by context).
    """
    found = find_personal_data(read_documents(spark, data_dir), carry=["doc_id"])
    base = found.withColumn("base", F.filter("spans", lambda s: ~s["by_context"]))

    def listed(column: str) -> Column:
        return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return base.select("doc_id", *map(number, KINDS), F.sha2(listed("base").cast("binary"), 256).alias("base_sha256"), listed("spans").alias("spans"))
