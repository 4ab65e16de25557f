"""Word shingles of one text and their one-permutation MinHash signature."""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd

SHINGLE_WORDS = 5
BINS = 128
_BIN_SHIFT = np.uint64(64 - 7)  # the top 7 bits of a hash name one of 128 bins
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_hashes(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's five-word shingles.

    Words are separated by ASCII white space and compared with A-Z in lower
    case.  A text of one to four words is a single shingle; one without words,
    or None, has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashed = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    width = min(SHINGLE_WORDS, len(words))
    count = len(words) - width + 1
    total = np.full(count, width, np.uint64)
    for k in range(width):
        total = _mix(total * _ODD + hashed[k : k + count])
    return np.unique(total)


def fingerprint(hashes: np.ndarray) -> bytes:
    """128 bits that name a hash set."""
    return hashlib.blake2b(hashes.tobytes(), digest_size=16).digest()


#: For each bin, the bins to copy from when it is empty, in order: fixed random choices.
_DONORS = np.random.default_rng(5).integers(0, BINS, size=(512, BINS), dtype=np.uint8)


def signature(hashes: np.ndarray) -> np.ndarray:
    """One-permutation MinHash of a non-empty sorted hash set, with optimal densification.

    The hash range is cut into bins and each keeps its smallest hash.  An empty
    bin copies the first filled one of a random sequence that depends only on
    the bin, so two signatures agree in a bin as often as their sets overlap.
    """
    bins = (hashes >> _BIN_SHIFT).astype(np.int64)
    first = np.flatnonzero(np.diff(bins, prepend=-1))
    filled = np.zeros(BINS, bool)
    filled[bins[first]] = True
    values = np.zeros(BINS, np.uint64)
    values[bins[first]] = hashes[first]
    empty = np.flatnonzero(~filled)
    donors = _DONORS[:, empty]
    usable = filled[donors]
    chosen = donors[usable.argmax(axis=0), np.arange(len(empty))]
    values[empty] = np.where(usable.any(axis=0), values[chosen], hashes[0])
    return values


def band_keys(values: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key per band of ``rows`` neighbouring bins; the band number is part of the key."""
    bands = values.reshape(-1, rows)
    keys = np.arange(1, len(bands) + 1, dtype=np.uint64)
    for k in range(rows):
        keys = _mix(keys * _ODD + bands[:, k])
    return keys
