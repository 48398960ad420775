"""Phrase mining against a brute-force count."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

from flowlens.llm.phrases import collocations, document_collocations, frequent_phrases

LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def expected_phrases(rows, support=100, best=2000):
    """All results for rows of (lang, text), by counting every run of words."""
    found, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            for k in range(1, 6):
                found[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, counts in found.items():
        frequent = {p: a for p, a in counts.items() if len(p) > 1 and a >= support}
        inner = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                 if j - i < len(p) and a >= counts[p[i:j]]}
        ranked = []
        for p, a in frequent.items():
            if p not in inner:
                score, cut = min((1000 * a * total[lang] // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), counts[p[:cut]], counts[p[cut:]]))
        out += [(lang, i, p.decode(), -a, left, right, total[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:best], start=1)]
    return sorted(out)


def test_document_collocations_equal_brute_force(spark, sf001, odd):
    for folder in (sf001, odd):
        rows = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("lang", "text").collect()
        assert sorted(map(tuple, document_collocations(spark, folder).collect())) == expected_phrases(rows)


def test_phrases_of_odd_texts(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choices(["New", "York", "a", "b\t", "c,", "é", "x."], k=rng.randint(0, 40))) for _ in range(300)]
    rows = [(rng.choice(["en", None, "fr"]), t, 1) for t in [*texts, None, "", " \t", "w " * 5000, *texts[:20]]]
    docs = spark.createDataFrame(rows, "lang string, text string, phrase int")
    got = sorted(map(tuple, collocations(docs, support=4, best=50).collect()))
    assert got == expected_phrases([r[:2] for r in rows], 4, 50)
    assert collocations(docs.limit(0)).count() == 0


def test_phrases_that_no_sample_proposed_are_found(spark):
    rows = [("en", "one two three four. one two")] * 7 + [("en", "one two three five")] * 3
    docs = spark.createDataFrame(rows, "lang string, text string")
    counts = {r["phrase"]: r["n"] for r in frequent_phrases(docs, 5).collect()}
    assert counts == {"": 54, "one": 17, "two": 17, "three": 10, "four": 7, "one two": 17, "two three": 10, "three four": 7,
                      "one two three": 10, "two three four": 7, "one two three four": 7}


def test_scores_beyond_64_bits_are_exact(spark):
    expression = ("(1000 * cast(a as decimal(17, 0)) * cast(n as decimal(17, 0)))"
                  " div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")
    a, n, left, right = 98_765_432_109, 9_876_543_210_987_654, 98_765_432_123, 123_456_789_012
    row = spark.createDataFrame([(a, n, left, right)], "a long, n long, l long, r long").selectExpr(f"{expression} as s").first()
    assert row["s"] == 1000 * a * n // (left * right)
