"""Encoding, token files and packing against the tokenizer library and exact round trips."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from flowlens.llm import text_encoder, token_files
from flowlens.llm.encoding import encoding_round_trip, tokenizer_file
from flowlens.llm.packing import pack, pack_documents, packed_documents, sequence_rooms
from flowlens.llm.text_encoder import TextEncoder, packed, read_tokenizer
from flowlens.llm.token_files import (
    document_token_files, from_levels, read_token_files, read_tokens, to_levels, token_at, write_token_files,
)

# Made up for the test: white space of every kind, special tokens, scripts, long runs.
ODD_TEXTS = ["", " ", "\n\n  a  b\t c \x1c\x1d x\x85y \xa0 z", "don't I'LL <|endoftext|>x <|startoftext|> ", "ΣΑΣ İstanbul ß ﬁ é́ 日本語 🙂 ½",
             "a" * 3000, "ab" * 2000 + "!" * 700, " " * 500 + "x" + " " * 3]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_library(name):
    described = read_tokenizer(tokenizer_file(name))
    encoder, library = TextEncoder(described), Tokenizer.from_str(described)
    rng = random.Random(5)
    texts = ODD_TEXTS + ["".join(rng.choices("aaabcdeETth  \n\t'.!0123é́ßñ 　\x1f\x85日<|", k=rng.randint(1, 60))) for _ in range(1500)]
    for text, known in zip(texts, library.encode_batch(texts, add_special_tokens=False), strict=True):
        assert encoder.encode(text) == packed(known.ids), ascii(text[:80])


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_many_texts_at_once_equal_library(name, monkeypatch):
    monkeypatch.setattr(text_encoder, "BLOCK_BYTES", 5000)
    described = read_tokenizer(tokenizer_file(name))
    rng = random.Random(6)
    # Made up for the test: words of mixed scripts and marks, in texts with and without odd white space.
    words = ["".join(rng.choices("aabcdeETths'.,!01²éİŉßñ\0日б", k=rng.randint(1, 9))) for _ in range(300)]
    texts = ODD_TEXTS + [rng.choice(" \n\u3000").join(rng.choices(words, k=rng.randint(0, 40))) for _ in range(800)]
    known = Tokenizer.from_str(described).encode_batch(texts, add_special_tokens=False)
    encoded = list(TextEncoder(described).encode_all(pa.array([*texts, None])))
    assert encoded == [*(packed(k.ids) for k in known), b""]


def test_distinct_words_are_encoded_once_a_block(monkeypatch):
    encoder, calls = TextEncoder(read_tokenizer(tokenizer_file("word_bpe_49k.json"))), []
    ranks = encoder.ranks
    monkeypatch.setattr(encoder, "ranks", lambda closed: calls.append(closed) or ranks(closed))
    texts = [f"alpha beta{k % 7}, gamma" for k in range(500)]
    assert len(list(encoder.encode_all(pa.array(texts)))) == 500
    assert len(calls) == 1 and calls[0].count("alpha") == 1


def test_round_trip_of_documents(spark, sf0001):
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(os.path.join(sf0001, "documents.parquet")).collect()}
    rows = encoding_round_trip(spark, sf0001).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    for r in rows:
        ids = library.encode(texts[r["doc_id"]], add_special_tokens=False).ids
        assert (r["n_tokens"], r["ids_sha256"]) == (len(ids), hashlib.sha256(packed(ids)).hexdigest())
        assert r["decoded_sha256"] == hashlib.sha256(texts[r["doc_id"]].encode()).hexdigest()


@pytest.mark.parametrize("ids", [[], [0], [255, 256, 65535, 65536, 2**32 - 1], list(range(0, 200_000, 37)) * 2])
def test_levels_give_back_every_id(ids):
    levels = to_levels(np.array(ids, np.uint32))
    assert from_levels(levels).tolist() == ids
    for at in range(0, len(ids), max(1, len(ids) // 200)):
        assert token_at(levels, at) == ids[at]


def test_token_files_of_documents(spark, sf0001):
    library = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(os.path.join(sf0001, "documents.parquet")).collect()}
    rows = {r["doc_id"]: r for r in document_token_files(spark, sf0001).collect()}
    start = 0
    for doc in sorted(texts):
        ids = [*library.encode(texts[doc], add_special_tokens=False).ids, 2]
        assert (rows[doc]["start"], rows[doc]["n_tokens"], rows[doc]["ids_crc32"]) == (start, len(ids), zlib.crc32(packed(ids)))
        start += len(ids)


def test_single_tokens_equal_decoded_files(spark, sf0001, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "SEGMENT_TOKENS", 5000)
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet")).repartition(4)
    write_token_files(docs, f"{scratch}/tokens", tokenizer_file("word_bpe_49k.json"), end_id=2)
    assert spark.read.parquet(f"{scratch}/tokens").count() > 8
    ids = np.frombuffer(b"".join(r["ids"] for r in read_token_files(spark, f"{scratch}/tokens").orderBy("start").collect()), "<u4")
    asked = [0, 0, len(ids) - 1, len(ids), -1, None, *range(3, len(ids), 97)]
    positions = spark.createDataFrame([(at, "mine") for at in asked], "position long, token string")
    found = [tuple(r) for r in read_tokens(spark, f"{scratch}/tokens", positions).collect()]
    assert sorted(found) == [(at, ids[at]) for at in sorted({at for at in asked if at is not None and 0 <= at < len(ids)})]
    assert read_tokens(spark, f"{scratch}/tokens", positions.limit(0)).count() == 0


def test_token_files_of_odd_rows(spark, scratch):
    docs = spark.createDataFrame([(3, None, "x"), (None, "a b", "y"), (1, "", None), (1, "", None)], "doc_id long, text string, part string")
    write_token_files(docs, f"{scratch}/tokens", tokenizer_file("word_bpe_49k.json"), end_id=2)
    rows = read_token_files(spark, f"{scratch}/tokens").orderBy("start").collect()
    assert [(r["key"], r["n_tokens"]) for r in rows] == [(None, 3), (1, 1), (1, 1), (3, 1)]
    write_token_files(docs.limit(0), f"{scratch}/none", tokenizer_file("word_bpe_49k.json"), end_id=2)
    assert read_token_files(spark, f"{scratch}/none").count() == 0


@pytest.mark.parametrize("lengths", [[], [0], [5000], [1] * 3000, [2048, 2047, 1, 7, 0, 9000]])
def test_pack_fills_sequences_without_gap_or_loss(lengths):
    rooms = sequence_rooms(sum(lengths), 2048)
    placed = sorted((at, offset, n) for _, _, n, at, offset in pack(lengths, 2048))
    reached = [0] * len(rooms)
    for at, offset, n in placed:
        assert offset == reached[at]
        reached[at] += n
    assert reached == rooms and all(r == 2048 or r & (r - 1) == 0 for r in rooms)
    for doc, length in enumerate(lengths):
        pieces = sorted((start, n) for d, start, n, _, _ in pack(lengths, 2048) if d == doc)
        assert sum(n for _, n in pieces) == length and all(a + n == b for (a, n), (b, _) in zip(pieces, pieces[1:], strict=False))


def test_packing_balances_cost():
    lengths = [1024] * 8 + [64] * 128
    costs: dict[int, int] = {}
    for _, _, n, at, _ in pack(lengths, 2048):
        costs[at] = costs.get(at, 0) + n * n
    assert max(costs.values()) <= 1.1 * min(costs.values())


def test_packed_documents_hold_every_id_once(spark, sf0001):
    library = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(os.path.join(sf0001, "documents.parquet")).collect()}
    pieces: dict[int, list] = {}
    for r in packed_documents(spark, sf0001).collect():
        pieces.setdefault(r["doc_id"], []).append(r)
    for doc, text in texts.items():
        ids, at = [*library.encode(text, add_special_tokens=False).ids, 1], 0
        for r in sorted(pieces[doc], key=lambda r: r["start"]):
            assert (r["start"], r["doc_tokens"]) == (at, len(ids))
            assert r["ids_crc32"] == zlib.crc32(packed(ids[at:at + r["length"]]))
            at += r["length"]
        assert at == len(ids)


def test_packing_odd_rows(spark):
    docs = spark.createDataFrame([(None, None, 1), (2, "", 1), (2, "a b", 1)], "doc_id long, text string, offset long")
    rows = pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=1).collect()
    tokens = {doc: sum(r["length"] for r in rows if r["doc_id"] == doc) for doc in (None, 2)}
    assert tokens == {None: 1, 2: 4}
    assert pack_documents(docs.limit(0), tokenizer_file("word_bpe_49k.json"), end_id=1).count() == 0
