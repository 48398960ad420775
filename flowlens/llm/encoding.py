"""Byte-pair encoding and decoding of a text column."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.pair_encoder import WORD_END, TokenBytes, byte_alphabet, raw_token
from flowlens.llm.text_encoder import read_tokenizer, text_encoder
from flowlens.llm.texts import read_documents, with_text_columns


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def token_bytes(tokenizer_json: str) -> TokenBytes:
    """The decoder of a vocabulary, built once per Python worker."""
    described = json.loads(tokenizer_json)
    model, alphabet = described["model"], byte_alphabet()
    special = {t["id"]: t["content"].encode("utf-8") for t in described["added_tokens"]}
    suffix = model.get("end_of_word_suffix") or None
    plain = {i: raw_token(t, alphabet, suffix) for t, i in model["vocab"].items()}
    return TokenBytes({i: t[:-1] + b" " if suffix and t.endswith(WORD_END) else t for i, t in plain.items()} | special)


def encode_texts(docs: DataFrame, tokenizer_path: str, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """``docs`` with column ``ids``: each text's token ids as little-endian unsigned 32-bit integers.

    A null or empty text has no ids.  An input column named ``ids`` is replaced; ``carry`` lists the
    columns to keep (default: all).
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def measure(texts):
        encode = text_encoder(vocabulary.value).encode
        return [[encode(t or "") for t in texts]]

    return with_text_columns(docs, measure, "ids binary", text, carry)


def decode_ids(encoded: DataFrame, tokenizer_path: str, ids: str = "ids", carry: list[str] | None = None) -> DataFrame:
    """``encoded`` with column ``decoded``: the text of each row's ids; null ids give the empty text.

    Bytes that are no valid UTF-8 become U+FFFD.
    """
    vocabulary = encoded.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def measure(rows):
        decode = token_bytes(vocabulary.value).decode
        return [[decode(np.frombuffer(r or b"", "<u4").astype(np.int64)).decode("utf-8", "replace") for r in rows]]

    return with_text_columns(encoded, measure, "decoded string", ids, carry)


def encoding_round_trip(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Encodes every document, decodes it again, and returns digests of both results.

    One row per document: doc_id, n_tokens, ids_sha256, decoded_sha256.  A null text counts as empty.
    """
    path = tokenizer_path or tokenizer_file("byte_bpe_50k.json")
    encoded = encode_texts(read_documents(spark, data_dir), path, carry=["doc_id"])
    decoded = decode_ids(encoded, path)
    return decoded.select(
        "doc_id",
        F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
