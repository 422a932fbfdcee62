"""Texts as UTF-8 bytes: folding, words and word hashes, at C speed.

Case folding covers A-Z only. Letters of other scripts are word characters and
stay as they are, so the rules don't depend on a Unicode version.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa

_WORD_BYTES = {*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)}

# Maps A-Z to a-z, keeps digits, a-z and every byte of a non-ASCII character, and blanks the rest.
FOLD = bytes(b + 32 if 0x41 <= b <= 0x5A else b if b in _WORD_BYTES else 0x20 for b in range(256))

_MIX_1, _MIX_2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def words(text: bytes) -> list[bytes]:
    """The text's words in lower case; anything but letters and digits separates them."""
    return text.translate(FOLD).split()


def texts(column: pa.Array) -> Iterator[bytes]:
    """A string column's values as bytes, one at a time; null is the empty text."""
    for value in column.cast(pa.binary()):
        yield value.as_py() or b""


def word_hashes(tokens: list[bytes]) -> np.ndarray:
    """A 32-bit hash of every word, in order."""
    return np.fromiter(map(crc32, tokens), np.uint32, len(tokens))


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    with np.errstate(over="ignore"):
        values = (values ^ (values >> np.uint64(30))) * _MIX_1
        values = (values ^ (values >> np.uint64(27))) * _MIX_2
    return values ^ (values >> np.uint64(31))


def shingle_hashes(tokens: list[bytes], size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` words; a shorter text is one run, an empty one has none."""
    codes = word_hashes(tokens).astype(np.uint64)
    if not len(codes):
        return codes
    count = max(1, len(codes) - size + 1)
    sums = np.zeros(count, np.uint64)
    with np.errstate(over="ignore"):
        for k in range(min(size, len(codes))):
            sums = mixed(sums + codes[k:k + count] + np.uint64(k + 1))
    return sums
