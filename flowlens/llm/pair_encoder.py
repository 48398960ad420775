"""Exact byte-pair encoding by backtracking, and decoding by an offset table.

A sequence of tokens is the byte-pair encoding of its bytes exactly when every two
neighbours would stay apart if they were encoded together.  ``PairEncoder`` therefore
takes the longest vocabulary match at each position, found by a walk down a trie of all
tokens, keeps it if it is compatible with the token before, and otherwise tries shorter
matches or steps back.  A position that led nowhere is never tried again, so the work is
at most the length of the text times that of the longest token.
"""

from __future__ import annotations

import json
from functools import lru_cache

import ahocorasick
import numpy as np

#: Stands for the end of a word in vocabularies that mark it; never occurs in UTF-8.
WORD_END = b"\xff"
#: Rows of the pair-compatibility table that a worker keeps before it starts a new one.
PAIRS_KEPT = 200_000


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files, with the byte.

    Visible Latin-1 characters stand for themselves, the other bytes for the characters
    from U+0100 on, in order.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


def raw_token(token: str, alphabet: dict[str, int], suffix: str | None) -> bytes:
    """Bytes of a token as vocabulary files write it, with the mark of a word's end."""
    ended = suffix is not None and token.endswith(suffix)
    return bytes(alphabet[c] for c in (token[: -len(suffix)] if ended else token)) + WORD_END * ended


class PairEncoder:
    """Encoder and decoder for one byte-pair vocabulary, given as a tokenizer's JSON text."""

    def __init__(self, tokenizer_json: str) -> None:
        model = json.loads(tokenizer_json)["model"]
        alphabet, suffix = byte_alphabet(), model.get("end_of_word_suffix") or None

        def raw(token: str) -> bytes:
            return raw_token(token, alphabet, suffix)

        self.word_end = WORD_END if suffix else b""
        self.ids = {raw(t): i for t, i in model["vocab"].items()}
        size = max(self.ids.values()) + 1
        self.rank, self.left, self.right = [-1] * size, [-1] * size, [-1] * size
        self.merge_rank: dict[int, int] = {}
        self.reachable = set()
        for token, i in self.ids.items():
            if len(token.removesuffix(WORD_END)) == 1:
                self.reachable.add(i)
        for rank, merge in enumerate(model["merges"]):
            a, b = (raw(t) for t in (merge.split(" ") if isinstance(merge, str) else merge))
            x, y, z = self.ids[a], self.ids[b], self.ids[a + b]
            if self.rank[z] < 0 and x in self.reachable and y in self.reachable and self.compatible(x, y):
                self.rank[z], self.left[z], self.right[z] = rank, x, y
                self.reachable.add(z)
            self.merge_rank.setdefault(x << 20 | y, rank)
        self.single = {t.decode("latin-1"): i for t, i in self.ids.items() if i in self.reachable}
        self.size = {i: len(t) for t, i in self.single.items()}
        self.widest = max(self.size.values())
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for token in self.single:
            self.automaton.add_word(token)
        self.automaton.make_automaton()
        #: The longest token that is a proper prefix of each token, or -1.
        self.shorter = {i: next((self.single[t[:k]] for k in range(len(t) - 1, 0, -1) if t[:k] in self.single), -1)
                        for t, i in self.single.items()}
        #: The longest token that begins each prefix of a token, or -1.
        self.begins = {"": -1}
        for token in sorted(self.single, key=len):
            for k in range(1, len(token) + 1):
                if token[:k] not in self.begins:
                    self.begins[token[:k]] = self.single.get(token[:k], self.begins[token[:k - 1]])
        self.apart: dict[int, bool] = {}

    def compatible(self, a: int, b: int) -> bool:
        """Whether tokens ``a`` and ``b``, side by side, are the encoding of their joined bytes.

        Undoes the merges next to the border, the latest first.  The two stay apart unless
        some pair that once met at the border merges before one of its sides is absorbed.
        """
        rank, merge_rank, until = self.rank, self.merge_rank, 1 << 40
        while True:
            if merge_rank.get(a << 20 | b, until) < until:
                return False
            if rank[a] > rank[b]:
                until = rank[a]
                a = self.right[a]
            elif rank[b] >= 0:
                until = rank[b] + 1  # of equal pairs the leftmost merges first
                b = self.left[b]
            else:
                return True

    def encode_piece(self, piece: bytes) -> list[int]:
        """Token ids of one piece of text that the vocabulary's split pattern keeps together."""
        text = (piece + self.word_end).decode("latin-1")
        if (whole := self.single.get(text)) is not None:
            return [whole]
        apart, shorter, lengths, begins = self.apart, self.shorter, self.size, self.begins
        widest, reach = self.widest, self.automaton.longest_prefix
        if len(apart) > PAIRS_KEPT:
            apart.clear()
        at, size, dead = 0, len(text), set()
        out: list[int] = []
        token = begins[text[:reach(text[:widest])]]
        while True:
            if token < 0:  # nothing fits here: go back and shorten the token before
                if not out:
                    raise ValueError("the text has no encoding in this vocabulary")
                dead.add(at)
                token = out.pop()
                at -= lengths[token]
                token = shorter[token]
                continue
            after = at + lengths[token]
            if after in dead:
                token = shorter[token]
                continue
            if out:
                pair = out[-1] << 20 | token
                if (fits := apart.get(pair)) is None:
                    fits = apart[pair] = self.compatible(out[-1], token)
                if not fits:
                    token = shorter[token]
                    continue
            out.append(token)
            at = after
            if at == size:
                return out
            rest = text[at:at + widest]
            token = begins[rest[:reach(rest)]]


class TokenBytes:
    """Decoder: the bytes of all tokens in one array, with the offset at which each begins."""

    def __init__(self, pieces: dict[int, bytes]) -> None:
        ordered = [pieces.get(i, b"") for i in range(max(pieces, default=-1) + 1)]
        self.blob = np.frombuffer(b"".join(ordered), np.uint8)
        self.offsets = np.concatenate([[0], np.cumsum([len(p) for p in ordered])]).astype(np.int64)

    def decode(self, ids: np.ndarray) -> bytes:
        """The joined bytes of ``ids``."""
        begin = self.offsets[ids]
        lengths = self.offsets[ids + 1] - begin
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        return self.blob[np.repeat(begin - ends + lengths, lengths) + np.arange(total)].tobytes()


@lru_cache(maxsize=2)
def pair_encoder(tokenizer_json: str) -> PairEncoder:
    """The encoder of a vocabulary, built once per Python worker."""
    return PairEncoder(tokenizer_json)
