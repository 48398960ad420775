"""Licence headers of source files, as their authors recommend them."""

from __future__ import annotations

import random

from flowlens.llm.license_notices import (
    APACHE_HEADER, BSD_CONDITIONS, BSD_DISCLAIMER, BSD_NAMES, FAMILIES, GNU_HEADER, ISC_TEXT, MIT_TEXT, MPL_HEADER, NOTICES, split_words,
)
from flowlens.llm.licenses import SLACK, find_notices

GPL = "GNU General Public License"
HEADERS = {
    GNU_HEADER.format(name=GPL, version="3"): {"gpl", "gpl-3.0"},
    GNU_HEADER.format(name=GPL, version="2"): {"gpl", "gpl-2.0"},
    GNU_HEADER.format(name="GNU Lesser General Public License", version="2.1"): {"lgpl", "lgpl-2.1"},
    GNU_HEADER.format(name="GNU Affero General Public License", version="3"): {"agpl-3.0"},
    APACHE_HEADER: {"apache", "apache-2.0"},
    MIT_TEXT: {"mit"},
    f"{BSD_CONDITIONS} {BSD_DISCLAIMER}": {"bsd", "bsd-2-clause"},
    f"{BSD_CONDITIONS} {BSD_NAMES} {BSD_DISCLAIMER}": {"bsd", "bsd-3-clause"},
    MPL_HEADER: {"mpl"},
    ISC_TEXT: {"isc"},
}


def labels(docs):
    return {r["id"]: {n["label"] for n in r["notices"]} for r in find_notices(docs).collect()}


def test_headers_get_their_labels(spark):
    texts = [*HEADERS]
    # Made-up source files: headers in comments, with other bullets, after code that repeats licence words.
    commented = ["\n".join(f" * {line}" for line in t.replace("1. ", "- ").replace("2. ", "- ").splitlines()) for t in texts]
    noisy = [f"{'gnu license software ' * 300} {t} {'apache mit ' * 50}" for t in texts]
    docs = spark.createDataFrame([*enumerate([*texts, *commented, *noisy])], "id long, text string")
    assert labels(docs) == {i: expected for i, expected in enumerate([*HEADERS.values()] * 3)}


def places(words, phrase):
    return {i for i in range(len(words)) if words[i:i + len(phrase)] == phrase}


def test_notices_equal_brute_force(spark):
    rng = random.Random(5)
    parts = [*(p for n in NOTICES for p in n.phrases), "GNU", "License", "version 3", "by by", "cc", "general public", "filler " * SLACK]
    texts = [" ".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(150)]
    docs = spark.createDataFrame([*enumerate(texts)], "id long, text string")
    for r in find_notices(docs).collect():
        words, expected = split_words(texts[r["id"]]), []
        for n in NOTICES:
            (first, opening), *later = n.placed_phrases
            expected += [(n.label, s) for s in places(words, opening)
                         if all(any(abs(p - s - at + first) <= SLACK for p in places(words, phrase)) for at, phrase in later)]
        assert sorted((n["label"], n["start"]) for n in r["notices"]) == sorted(expected)
        assert all(0 < n["score"] <= 1 for n in r["notices"])


def test_families_have_phrases_of_their_own():
    names = {n.phrases[0] for n in FAMILIES}
    assert sum(n.phrases[0] in names for n in NOTICES) == len(FAMILIES)
