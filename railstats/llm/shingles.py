"""Word shingles of a text as 64-bit hashes, and their MinHash signature."""

from __future__ import annotations

import math
import re

import numpy as np

_NOT_WORD = re.compile(r"\W+")
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_SIGNATURE_CHUNK = 4096

_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to at least n - 1 of the base and of its inverse, kept for later texts."""
    global _powers, _inverse_powers
    if len(_powers) < n:
        size = 1 << (n - 1).bit_length()

        def table(base: int) -> np.ndarray:
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            return np.multiply.accumulate(factors)

        _powers, _inverse_powers = table(_BASE), table(_BASE_INVERSE)
    return _powers, _inverse_powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; different values stay different."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words.

    Words are runs of letters, digits and underscores, compared without case.
    A text of fewer words is one shingle; one without words, or NULL, has none.
    """
    data = _NOT_WORD.sub(" ", text.lower()).strip().encode("utf-8", "surrogatepass") if text else b""
    if not data:
        return np.empty(0, np.uint64)
    letters = np.frombuffer(data, np.uint8)
    powers, inverse = _powers_up_to(len(letters) + 1)
    # Differences of running sums give the polynomial hash of any stretch of the text.
    sums = np.zeros(len(letters) + 1, np.uint64)
    np.cumsum(letters * powers[: len(letters)], out=sums[1:])
    spaces = np.flatnonzero(letters == 32)
    starts = np.concatenate(([0], spaces + 1))
    ends = np.concatenate((spaces, [len(letters)]))
    n = max(1, len(starts) - width + 1)
    starts, ends = starts[:n], ends[-n:]
    return np.unique(mix((sums[ends] - sums[starts]) * inverse[starts]))


def bands_and_rows(threshold: float, recall: float, most_hashes: int = 128) -> tuple[int, int]:
    """Bands and rows per band that find a pair of the given similarity with probability ``recall``.

    Of all such choices within ``most_hashes`` it takes the one with most rows,
    which lets the fewest dissimilar pairs through.
    """
    if not 0 < threshold <= 1 or not 0 < recall < 1:
        raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")
    if threshold == 1:
        return 1, most_hashes
    best = None
    for rows in range(1, most_hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows))
        if bands * rows <= most_hashes:
            best = (bands, rows)
    if best is None:
        raise ValueError("no number of bands within most_hashes reaches this recall")
    return best


class BandHasher:
    """MinHash signatures cut into bands; one 64-bit value per band."""

    def __init__(self, bands: int, rows: int, seed: int = 7):
        random = np.random.default_rng(seed)
        n = bands * rows
        self._flip = random.integers(0, 1 << 63, (n, 1), np.uint64)
        self._factor = random.integers(0, 1 << 63, (n, 1), np.uint64) * np.uint64(2) + np.uint64(1)
        self._shape = (bands, rows)
        self._weights = random.integers(0, 1 << 63, (bands, rows), np.uint64) * np.uint64(2) + np.uint64(1)

    def __call__(self, shingles: np.ndarray) -> np.ndarray:
        lowest = None
        for i in range(0, len(shingles), _SIGNATURE_CHUNK):
            part = ((shingles[None, i : i + _SIGNATURE_CHUNK] ^ self._flip) * self._factor).min(axis=1)
            lowest = part if lowest is None else np.minimum(lowest, part)
        return mix((mix(lowest.reshape(self._shape)) * self._weights).sum(axis=1)).view(np.int64)
