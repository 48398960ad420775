"""Whole texts to token ids, encoding repeated words once.

Natural text repeats its words, so a worker encodes each distinct word once and joins the
remembered ids.  The memory is bounded: when a table is full, only the entries used since it was
last full stay.  Where the vocabulary ignores white space, the distinct words of a whole block of
texts are encoded together.
"""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from tokenizers import Tokenizer

from flowlens.llm.pair_encoder import WORD_END, PairEncoder

#: White space as the vocabularies' split patterns understand it.
SPACE = "\t-\r \x85\xa0  -     　"
CONTRACTIONS = "'s|'t|'re|'ve|'m|'ll|'d"
SPACED_PIECES = regex.compile(
    rf"{CONTRACTIONS}| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
PLAIN_PIECES = regex.compile(rf"{CONTRACTIONS}|\p{{L}}+|\p{{N}}|[^{SPACE}\p{{L}}\p{{N}}]+")
#: A word with the white space before it; no piece of text reaches over its borders.
SPACED_WORDS = re.compile(rf"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
#: Separators that Python's split() takes for white space but the patterns don't.
ODD_SEPARATORS = re.compile("[\x1c-\x1f\x85]")
#: Letters whose case folding and composition are the same in every Unicode version.
LATIN_WORD = re.compile("[!-~¡-ſ]+")
#: Words in each half of a table.
WORDS_KEPT = 100_000
#: Bytes of text whose distinct words are encoded together.
BLOCK_BYTES = 8_000_000


class Remembered(dict):
    """Ids of words or pieces, computed by ``encode`` on first use; holds two halves at most."""

    def __init__(self, encode: Callable[[str], bytes]) -> None:
        self.encode = encode
        self.older: dict[str, bytes] = {}

    def __missing__(self, key: str) -> bytes:
        ids = self.older.get(key)
        if ids is None:
            ids = self.encode(key)
            if len(key) > 64:
                return ids
        if len(self) >= WORDS_KEPT:
            self.older = dict(self)
            self.clear()
        self[key] = ids
        return ids


def packed(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def plain_pieces(word: str) -> list[str]:
    """Pieces of a lower-case Latin word, for vocabularies that ignore white space."""
    if word.isalpha():
        return [word]
    if word[:-1].isalpha():
        return [word[:-1], word[-1]]
    return PLAIN_PIECES.findall(word)


def ranked_encoder(pairs: PairEncoder) -> tuple[Callable[[str], list[int]], np.ndarray]:
    """Encoder of word pieces for a vocabulary that marks word ends, run by tiktoken, and the id of each of its ranks.

    tiktoken knows no word ends, so a NUL closes each piece: joining it to the last byte comes before all
    other merges.  A NUL that closes nothing has rank 0.
    """
    closed = {t: t[:-1] + b"\0" if t.endswith(WORD_END) else t for t, i in pairs.ids.items() if i in pairs.reachable}
    atoms = sorted((t for t in closed if len(t) == 2 and pairs.rank[pairs.ids[t]] < 0), key=closed.get)
    merged = sorted((t for t in closed if pairs.rank[pairs.ids[t]] >= 0), key=lambda t: pairs.rank[pairs.ids[t]])
    ids = [pairs.ids.get(bytes([b]), 0) for b in range(256)] + [pairs.ids[t] for t in [*atoms, *merged]]
    ranks = {bytes([b]): b for b in range(256)} | {closed[t]: 256 + k for k, t in enumerate([*atoms, *merged])}
    pieces = tiktoken.Encoding("pieces", pat_str=r"[^\x00]*\x00", mergeable_ranks=ranks, special_tokens={})
    return pieces.encode_ordinary, np.array(ids, "<u4")


class TextEncoder:
    """Encodes whole texts with one byte-pair vocabulary, special tokens in the text included.

    ``encode`` returns the ids as little-endian unsigned 32-bit integers.
    """

    def __init__(self, tokenizer_json: str) -> None:
        described = json.loads(tokenizer_json)
        self.pairs = PairEncoder(tokenizer_json)
        self.plain = bool(self.pairs.word_end)
        self.special = {t["content"]: packed([t["id"]]) for t in described["added_tokens"]}
        self.splitter = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.library = Tokenizer.from_str(tokenizer_json) if self.plain else None
        self.words = Remembered(self.encode_word)
        self.pieces = Remembered(self.encode_piece)
        if self.plain:
            self.ranks, self.rank_ids = ranked_encoder(self.pairs)
            self.unusual = "|".join([ODD_SEPARATORS.pattern, *map(re.escape, self.special)])

    def encode(self, text: str) -> bytes:
        if self.splitter is None or not any(s in text for s in self.special):
            return self.encode_ordinary(text)
        return b"".join(self.special.get(part) or self.encode_ordinary(part) for part in self.splitter.split(text))

    def encode_ordinary(self, text: str) -> bytes:
        if self.plain:
            if ODD_SEPARATORS.search(text):
                return packed(self.library.encode(text, add_special_tokens=False).ids)
            words = text.split()
        else:
            words = SPACED_WORDS.findall(text)
        return b"".join(map(self.words.__getitem__, words))

    def encode_all(self, texts: pa.StringArray) -> Iterator[bytes]:
        """``encode`` of each text, a null one being empty."""
        if not self.plain:
            yield from (self.encode(text or "") for text in texts.to_pylist())
            return
        texts = pc.fill_null(texts, "")
        blocks = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // BLOCK_BYTES
        for first, last in pairwise([0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(texts)]):
            yield from self.encode_block(texts.slice(first, last - first))

    def encode_block(self, texts: pa.StringArray) -> list[bytes]:
        """``encode`` of each text, for a vocabulary that ignores white space."""
        unusual = pc.match_substring_regex(texts, self.unusual)
        split = pc.utf8_split_whitespace(pc.if_else(unusual, "", texts))
        words = split.flatten().dictionary_encode()
        ids, begins, counts = self.encode_words(words.dictionary.to_numpy(zero_copy_only=False))
        at = words.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(counts[at])])
        joined = ids[np.repeat(begins[at] - ends[:-1], counts[at]) + np.arange(ends[-1])].tobytes()
        encoded = [joined[a:b] for a, b in pairwise((4 * ends[split.offsets.to_numpy()]).tolist())]
        for i in np.flatnonzero(unusual.to_numpy(zero_copy_only=False)).tolist():
            encoded[i] = self.encode(texts[i].as_py())
        return encoded

    def encode_words(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of words without white space, the place where those of each word begin, and their number."""
        others = [i for i, word in enumerate(words) if not LATIN_WORD.fullmatch(word)]
        apart = [self.words[word] if word else b"" for word in words[others]]
        words[others] = "-"
        closed = "".join(["\0".join(plain_pieces(word.lower())) + "\0\0" for word in words])  # a lone NUL ends a word
        ranks = np.array(self.ranks(closed), np.int64)
        ends = np.flatnonzero(ranks == 0)
        begins = np.concatenate([[0], ends + 1])[:-1]
        counts = ends - begins
        counts[others] = [len(ids) // 4 for ids in apart]
        begins[others] = len(ranks) + np.cumsum(counts[others]) - counts[others]
        return np.concatenate([self.rank_ids[ranks], np.frombuffer(b"".join(apart), "<u4")]), begins, counts

    def encode_piece(self, piece: str) -> bytes:
        """Ids of a piece that the vocabulary's split pattern keeps together."""
        if self.plain and "\0" not in piece:
            return self.rank_ids[self.ranks(piece + "\0")].tobytes()
        return packed(self.pairs.encode_piece(piece.encode("utf-8", "surrogatepass")))

    def encode_word(self, word: str) -> bytes:
        """Ids of one word, with the white space before it if the vocabulary keeps that."""
        pieces = self.pieces
        if not self.plain:
            if word[0] == " " and word[1:].isalpha():
                return pieces[word]
            return b"".join([pieces[p] for p in SPACED_PIECES.findall(word)])
        if not LATIN_WORD.fullmatch(word):
            return packed(self.library.encode(word, add_special_tokens=False).ids)
        return b"".join([pieces[p] for p in plain_pieces(word.lower())])


@lru_cache(maxsize=2)
def text_encoder(tokenizer_json: str) -> TextEncoder:
    """The encoder of a vocabulary, built once per Python worker."""
    return TextEncoder(tokenizer_json)


def read_tokenizer(path: str) -> str:
    """A tokenizer's JSON text, read where the job is planned and sent to the workers."""
    with open(path, encoding="utf-8") as file:
        return file.read()
