"""Text operations against brute-force versions, on made-up rows with nulls, repeats and clashing names."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from flowlens.llm import personal_data, similar_texts
from flowlens.llm.components import connected_components
from flowlens.llm.exact_copies import exact_copies, mark_copies, merge_all
from flowlens.llm.licenses import find_notices, license_scan
from flowlens.llm.personal_data import find_personal_data, known_forms, learn_patterns, redact
from flowlens.llm.quality import RULES, TextMeasures, apply_rules, quality_verdicts
from flowlens.llm.sharding import assign_shards, jump_hash
from flowlens.llm.similar_texts import candidate_edges, metric_links, similar_documents, similar_groups, spanning_links
from flowlens.llm.toxicity import PARTS, ToxicWords, learn_toxic_words, passages, score_toxicity, toxic_documents, with_shares

SCHEMA = "doc_id long, text string, kept string, Score int, spans int"


def odd_docs(spark, texts):
    """Rows with the given texts, a null id, repeated rows and columns named like results."""
    rows = [(i, t, "mine", 7, None) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, None, None, None, None), rows[0]], SCHEMA)


def documents(spark, folder):
    return {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).collect()}


def test_repeated_words_equal_brute_force():
    rng = random.Random(3)
    for _ in range(300):
        words = rng.choices("ab c d".split(), k=rng.randint(0, 30))
        seen = Counter(zip(words, words[1:], words[2:], strict=False))
        covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:], strict=False)) if seen[w] > 1 for k in range(3)}
        assert TextMeasures(" ".join(words)).n_repeat_words == len(covered)


def test_rules_keep_clean_texts(spark, sf001):
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    joined = quality_verdicts(spark, sf001).join(labels, "doc_id").where("not base_failed").collect()
    assert np.mean([r["kept"] == (r["quality"] == 1) for r in joined]) > 0.97


def test_rules_on_odd_rows(spark):
    docs = odd_docs(spark, ["word " * 10, "", " ".join(f"w{i}x" for i in range(80))])
    rows = apply_rules(docs, RULES).collect()
    assert Counter(r["kept"] for r in rows) == {False: 4, True: 1}
    assert apply_rules(docs.limit(0)).count() == 0


def test_exact_copies_equal_groups(spark, sf0001, odd):
    for folder in (sf0001, odd):
        texts, last, size = documents(spark, folder), {}, Counter()
        for doc, text in texts.items():
            last[text], size[text] = max(last.get(text, -1), doc), size[text] + 1
        for r in exact_copies(spark, folder).collect():
            text = texts[r["doc_id"]]
            assert (r["keep_id"], r["group_size"], r["kept"]) == (last[text], size[text], last[text] == r["doc_id"])
            assert r["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_copies_that_outgrow_the_table_are_spilled():
    rows = [(f"text {i % 500}", i, 1) for i in range(5000)]
    merged = {text: (last, n) for text, last, n in merge_all(iter(rows), limit=4000)}
    assert merged == {f"text {i}": (4500 + i, 10) for i in range(500)}


def test_copies_of_odd_rows(spark):
    rows = mark_copies(odd_docs(spark, ["a", "a", "", "b"])).collect()
    assert sorted((r["doc_id"] is None, r["doc_id"], r["group_size"], r["kept"]) for r in rows if r["doc_id"] is not None) == [
        (False, 0, 3, False), (False, 0, 3, False), (False, 1, 3, True), (False, 2, 2, True), (False, 3, 1, True)]


def brute_places(text, phrase):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text))
    return len(words), [i for i in range(len(words)) if words[i:i + len(phrase)] == phrase]


def test_license_places_equal_brute_force(spark, sf0001, sf001):
    families = {"gpl": "gnu general public license", "apache": "apache license", "cc-by": "cc by", "mit": "mit license"}
    for folder in (sf0001, sf001):
        texts = documents(spark, folder)
        for r in license_scan(spark, folder).collect():
            found = {label: brute_places(texts[r["doc_id"]], phrase.split()) for label, phrase in families.items()}
            places = sorted(p for _, ps in found.values() for p in ps)
            assert (r["n_words"], r["n_base"]) == (found["mit"][0], len(places))
            assert (r["first_word"], r["last_word"]) == ((places[0], places[-1]) if places else (None, None))
            assert r["base_labels"] == ",".join(sorted(label for label, (_, ps) in found.items() if ps))


def test_licenses_of_odd_rows(spark):
    docs = odd_docs(spark, ["MIT License, mit-license", "cc cc by by", "permission is hereby granted, free of charge", ""])
    rows = {r["doc_id"]: [(n["label"], n["start"]) for n in r["notices"]] for r in find_notices(docs).collect()}
    assert rows == {0: [("mit", 0), ("mit", 2)], 1: [("cc-by", 1)], 2: [("mit", 0)], 3: [], None: []}


# Made-up addresses and numbers, among them near misses.
PERSONAL = "a.b@x.org c@@d.e f@g.h@i.jk 10.0.0.256 1.2.3.4.5.6.7.8 4111 1111 1111 1111 4111-1111-1111-1112 +49 (30) 123-456 +1 2 @q.r"


def test_address_with_many_leading_zeros():
    zeros = "0" * 5000
    assert known_forms(f"from {zeros}1.2.3.4") == [(5, 5012, "ip")]
    assert known_forms(f"from {zeros}256.2.3.4") == []


def test_known_forms_equal_patterns():
    forms = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def right(kind, found):
        digits = [int(c) for c in found if c.isdigit()]
        if kind == "ip":
            return all(int(p) <= 255 for p in found.split("."))
        if kind == "phone":
            return 9 <= len(digits) <= 15
        total = sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(reversed(digits)))
        return kind == "email" or 12 <= len(digits) <= 19 and total % 10 == 0

    rng = random.Random(8)
    for text in [PERSONAL, *("".join(rng.choices("ab@..19 -+(5\n", k=60)) for _ in range(3000))]:
        slow = [(*m.span(), kind) for kind, form in forms.items() for m in re.finditer(form, text) if right(kind, m[0])]
        assert known_forms(text) == sorted(slow, key=lambda s: (s[0], list(forms).index(s[2]))), text


def test_context_finds_unseen_identifiers(spark):
    # Made-up customer lines: known phone numbers teach the words before them.
    texts = [f"Please call desk phone: +49 30 55{i:04d} now" for i in range(40)] + ["His desk phone: 5550199 is new", "It cost 5550199 in all"]
    docs = odd_docs(spark, texts)
    assert learn_patterns(docs) == {"desk phone:": "phone"}
    found = {r["doc_id"]: [s["by_context"] for s in r["spans"]] for r in find_personal_data(docs).collect()}
    assert found[40] == [True] and found[41] == [] and found[None] == [] and found[3] == [False]
    cleaned = {r["doc_id"]: r["text"] for r in redact(docs).collect()}
    assert cleaned[40] == "His desk phone: <phone> is new" and cleaned[41] == texts[41] and cleaned[None] is None


def test_repeats_and_copies_leave_patterns_trusted(spark):
    # Made-up customer lines: every known number in three texts, and a line without one in a hundred copies.
    texts = [f"Note {k}: desk phone: +49 30 55{i:04d} now" for i in range(40) for k in range(3)]
    texts += ["The desk phone: is broken"] * 100 + ["His desk phone: 5550199 is new"]
    assert learn_patterns(odd_docs(spark, texts)) == {"desk phone:": "phone"}


@pytest.mark.parametrize("sent", [0, 100])
def test_patterns_hold_in_a_large_table(spark, monkeypatch, sent):
    # Made-up customer lines: one useful pattern among 50,000 numbers that follow other words.
    monkeypatch.setattr(personal_data, "SENT_TEXTS", sent)
    texts = [f"desk phone: +49 30 55{i:04d} now" for i in range(4)] + ["His desk phone: 5550199 is new"]
    texts += ["\n".join(f"part{i} no{k} {10**6 + i}" for i in range(k, 50_000, 50)) for k in range(50)]
    rows = redact(odd_docs(spark, texts)).where("doc_id = 4").collect()
    assert [r["text"] for r in rows] == ["His desk phone: <phone> is new"]


def test_discovered_identifiers_teach_further_patterns(spark):
    # Made-up customer lines: each cue shares two of its four numbers with the one before; only the first has known forms.
    cues = ["desk phone:", "ext no:", "room line:", "night bell:", "spare set:", "last resort:"]
    texts = [f"Call desk phone: +49 30 55{i:04d} now" for i in range(40)]
    texts += [f"Call {cue} {5550100 + 2 * k + i} now" for k, cue in enumerate(cues) for i in range(4)]
    texts += [f"Take part no: {7000000 + i} now" for i in range(9)]
    assert learn_patterns(odd_docs(spark, texts)) == dict.fromkeys(cues, "phone")


def test_bounds_on_identifiers_hold(spark):
    sizes = {f"number {n}": n for n in [3, 4, 15, 16, 17, 63, 64, 65, 4 ** 9 - 1, 4 ** 9]}
    bounds = personal_data.PatternFilter(spark.createDataFrame(list(sizes.items()), "pattern string, n long"))
    assert all(n < bounds.below(p) <= 4 * n for p, n in sizes.items()) and bounds.below("of the") == 0


def test_jump_hash_moves_rows_only_into_the_new_shard():
    keys = np.random.default_rng(1).integers(0, 2**63, 20_000).astype(np.uint64)
    for shards in (1, 2, 16, 100):
        before, after = jump_hash(keys.copy(), shards), jump_hash(keys.copy(), shards + 1)
        moved = before != after
        assert (after[moved] == shards).all() and abs(moved.mean() - 1 / (shards + 1)) < 0.02
        assert before.min() >= 0 and before.max() == shards - 1


@pytest.mark.parametrize("blocks", [1, 7])
def test_slots_are_gapless(spark, blocks):
    rows = assign_shards(odd_docs(spark, ["x"] * 300), "doc_id", 4, blocks).collect()
    for shard in range(4):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert len(rows) == 302


def shingle_words(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return set(zip(*(words[k:] for k in range(5)), strict=False)) if len(words) >= 5 else {tuple(words)} - {()}


def brute_components(texts):
    sets, label = {d: shingle_words(t) for d, t in texts.items()}, {d: d for d in texts}
    order = sorted(texts)
    for i, a in enumerate(order):
        for b in order[i + 1:]:
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= 80 * (len(sets[a]) + len(sets[b]) - shared) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {d: low if c == high else c for d, c in label.items()}
    return {d: (len(sets[d]), label[d]) for d in texts}


def test_similar_documents_equal_brute_force(spark, sf0001, odd):
    for folder in (sf0001, odd):
        got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_documents(spark, folder).collect()}
        assert got == brute_components(documents(spark, folder))


def test_similar_groups_of_variants_and_odd_rows(spark):
    rng = random.Random(2)
    base = [f"w{i}" for i in range(60)]
    texts = ["", None, "one two", "ONE two", " ".join(base)]
    for _ in range(60):  # chains of ever more changed copies
        words = texts[-1].split()
        words[rng.randrange(len(words))] = f"x{rng.random()}"
        texts.append(" ".join(words))
    got = {r["id"]: (r["n_shingles"], r["component_id"]) for r in similar_groups(odd_docs(spark, texts)).collect()}
    assert got.pop(None) == (0, None)
    assert got == brute_components(dict(enumerate(texts)))


def changed_copies(rng, count, share):
    """Texts of 60 words, each word of the first one changed with probability ``share``."""
    base = [f"w{i}" for i in range(60)]
    return [" ".join(f"x{rng.random()}" if rng.random() < share else w for w in base) for _ in range(count)]


def test_large_regions_are_joined_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(similar_texts, "BLOCK", 20)
    rng = random.Random(6)
    texts = changed_copies(rng, 150, 0.02) + changed_copies(rng, 60, 0.06)
    rng.shuffle(texts)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["id"]: (r["n_shingles"], r["component_id"]) for r in similar_groups(docs).collect()}
    assert got == brute_components(dict(enumerate(texts)))
    assert 1 < len({component for _, component in got.values()}) < 200


def test_links_grow_with_the_size_of_a_group(spark, monkeypatch):
    found = []

    def counted(edges):
        found.append(edges.count())
        return connected_components(edges)

    monkeypatch.setattr(similar_texts, "BLOCK", 20)
    monkeypatch.setattr(similar_texts, "connected_components", counted)
    rng = random.Random(7)
    for size in (200, 400):
        docs = spark.createDataFrame(list(enumerate(changed_copies(rng, size, 0.01))), "doc_id long, text string")
        assert similar_groups(docs).select("component_id").distinct().count() < size / 5
    half = len(found) // 2
    assert sum(found[half:]) < 2.3 * sum(found[:half])


def test_rows_that_share_an_id_are_told_apart(spark):
    rng = random.Random(8)
    one, other = changed_copies(rng, 2, 0.01), [" ".join(f"v{i}" for i in range(60)), "something else altogether in a few words"]
    rows = [(1, one[0]), (2, one[1]), (2, other[0]), (3, other[0] + " more"), (3, other[0] + " more"), (4, other[1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    groups = {(r["id"], r["component_id"]) for r in similar_groups(docs).collect()}
    assert groups == {(1, 1), (2, 1), (2, 2), (3, 2), (4, 4)}
    kept = corpus_pipeline.drop_similar_texts(spark, corpus_pipeline.drop_exact_copies(spark, docs, ""), "").collect()
    assert len(kept) == 3
    assert sum(r["text"] in one for r in kept) == 1 and sum(r["text"].startswith("v0") for r in kept) == 1


def test_metric_links_lose_nothing():
    rng = np.random.default_rng(4)
    centres = [rng.choice(10_000, 80, replace=False) for _ in range(12)]
    sets = []
    for k in range(400):
        kept = rng.random(80) > 0.08
        sets.append(np.unique(np.concatenate([centres[k % 12][kept], rng.choice(10_000, 4)])).astype(np.uint64))
    order = np.argsort([len(s) for s in sets], kind="stable")
    links = {tuple(sorted(p)) for p in metric_links(sets, order)}
    slow = {(i, j) for i in range(400) for j in range(i + 1, 400)
            if 100 * (n := len(np.intersect1d(sets[i], sets[j]))) >= 80 * (len(sets[i]) + len(sets[j]) - n)}
    assert links == slow and slow
    assert spanning_links(iter([(0, 1), (1, 2), (4, 3)]), 5) == [(1, 0), (2, 0), (4, 3)]


def test_components_of_long_chains(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(30)] + [(50, 40), (41, 50)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert found == {i: 0 for i in range(31)} | {40: 40, 41: 40, 50: 40}


def test_estimated_sizes_do_not_grow_with_the_rounds(spark, capsys):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)], "a long, b long")
    found = connected_components(edges)
    connected_components(found.selectExpr("node AS a", "component AS b")).explain("cost")
    assert "sizeInBytes=" in (plan := capsys.readouterr().out) and "E+" not in plan


def test_near_copies_are_connected_by_few_edges(spark):
    texts = changed_copies(random.Random(9), 200, 0.01)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sketches = similar_texts.shingled(docs, "doc_id", "text")
    edges = candidate_edges(sketches)
    assert edges.count() < 2 * len(texts)
    assert {r["component"] for r in connected_components(edges).collect()} == {0}


def test_passages_are_the_maximal_segments():
    weights = {b"a": 2.0, b"b": 3.0}
    assert passages(b"x a y b x x x x x x x x a".split(), weights) == [(1, 4, 4.5), (12, 13, 2.0)]
    assert passages([], weights) == []


def test_toxicity_on_held_out_labels(spark, sf001, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    rows = toxic_documents(spark, folder).where("held_out").join(labels, "doc_id").collect()
    caught = [r["toxic"] for r in rows if r["predicted"] == 1]
    assert np.mean(caught) > 0.85 and sum(caught) > 0.8 * sum(r["toxic"] for r in rows)


def test_copies_share_the_weight_of_one_document(spark):
    """The texts are made up of numbered words: one copied text, and many that have only a passage in common."""
    copied = " ".join(f"copy{i}" for i in range(100))
    passage = " ".join(f"common{i}" for i in range(30))
    rows = [(f"{copied} end{i}", 1) for i in range(50)]
    rows += [(f"{passage} " + " ".join(f"own{i}x{k}" for k in range(100)), 0) for i in range(50)]
    rows += [(None, 0), ("", 1), ("alone", 0)]
    shares = {r["text"]: r["share"] / PARTS for r in with_shares(spark.createDataFrame(rows, "text string, toxic int")).collect()}
    assert len(shares) == 101 and shares["alone"] == 1
    assert sum(v for t, v in shares.items() if t.startswith("copy")) < 5
    assert sum(v for t, v in shares.items() if t.startswith("common")) > 25


def test_toxicity_of_odd_rows(spark):
    rows = score_toxicity(odd_docs(spark, ["", "fine bad BAD day", "fine day"]), ToxicWords({b"bad": 6.0}, 0.01)).collect()
    scores = {r["doc_id"]: r["score"] for r in rows}
    assert scores[0] == scores[2] == scores[None] == 0 and scores[1] > 0.9
    empty = spark.createDataFrame([], "text string, toxic int, doc_id long")
    assert learn_toxic_words(empty).weights == {}


def test_pipeline_keeps_one_clean_copy(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, sf0001)
        assert docs.columns == before.columns
        docs = spark.createDataFrame(docs.collect(), docs.schema)
    assert docs.count() == docs.select("text").distinct().count() > 50
    pieces = corpus_pipeline.run(spark, sf0001)
    assert pieces.select("doc_id").distinct().count() == docs.count()
