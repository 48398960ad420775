"""Sets of word shingles, as 64-bit hashes."""

from __future__ import annotations

from itertools import starmap

import numpy as np
import xxhash

#: A-Z in lower case, all else as it is.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Odd multipliers that give each place in a shingle its own hash.
PLACES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


def mixed(codes: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the 64-bit result; a bijection."""
    codes = (codes ^ (codes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    codes = (codes ^ (codes >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
    return codes ^ (codes >> np.uint64(32))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of all runs of five words; of all words at once where there are fewer.

    Words are runs of characters other than ASCII white space, with A-Z in lower case.  A null, empty
    or blank text has no shingles.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return np.zeros(0, np.uint64)
    codes = mixed(np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)))
    width = min(len(words), len(PLACES))
    count = len(words) - width + 1
    runs = sum(starmap(lambda k, place: codes[k:k + count] * place, enumerate(PLACES[:width])), np.full(count, width, np.uint64))
    return np.unique(mixed(runs))
