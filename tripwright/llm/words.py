"""Words of whole texts as 64-bit hashes, and hashes of runs of consecutive words."""

from __future__ import annotations

import numpy as np

from tripwright.llm.blocks import mixed

WHITE_SPACE = bytes([32, 9, 10, 11, 12, 13])
#: Everything in ASCII but digits and letters.
NO_LETTERS = bytes(c for c in range(128) if not chr(c).isalnum())
#: Bytes hashed together; a text is cut between words.
PIECE = 1 << 18
FACTOR = 0x9E3779B97F4A7C15 & ~7 | 5

_powers: dict[int, np.ndarray] = {}


def powers(factor: int, n: int) -> np.ndarray:
    """1, factor, factor squared and so on, modulo 2 ** 64."""
    if factor not in _powers or len(_powers[factor]) < n:
        steps = np.full(max(n, PIECE + 64), factor, np.uint64)
        steps[0] = 1
        _powers[factor] = np.cumprod(steps)
    return _powers[factor][:n]


class Splitter:
    """Cuts texts into words: runs of bytes outside `separators`."""

    def __init__(self, separators: bytes = WHITE_SPACE, fold_case: bool = False):
        self.is_separator = np.zeros(256, bool)
        self.is_separator[list(separators)] = True
        self.separators = bytes.maketrans(separators, b" " * len(separators))
        self.fold_case = fold_case
        self.values = mixed(np.arange(1, 257, dtype=np.uint64))

    def words(self, text: bytes) -> list[bytes]:
        return (text.lower() if self.fold_case else text).translate(self.separators).split()

    def hashes(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The hash of every word of all texts, and how many words each text has."""
        ends = np.cumsum([len(text) + 1 for text in texts])
        text = b" ".join(texts) + b" "
        if self.fold_case:
            text = text.lower()
        hashes, starts_at, low = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
        while low < len(text):
            high = self._cut(text, low)
            starts, found = self._piece(np.frombuffer(text, np.uint8, high - low, low))
            hashes.append(found)
            starts_at.append(starts + low)
            low = high
        counts = np.diff(np.r_[0, np.searchsorted(np.concatenate(starts_at), ends)])
        return np.concatenate(hashes), counts

    def _cut(self, text: bytes, low: int) -> int:
        """The end of a piece: after a separator, however long the word before it is."""
        high = low + PIECE
        while high < len(text):
            near = np.flatnonzero(self.is_separator[np.frombuffer(text, np.uint8, min(4096, len(text) - high), high)])
            if len(near):
                return high + int(near[0]) + 1
            high += 4096
        return len(text)

    def _piece(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of the words of a piece, which ends with a separator."""
        gap = self.is_separator[data]
        edges = np.flatnonzero(gap[1:] != gap[:-1]) + 1
        if not gap[0]:
            edges = np.r_[0, edges]
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * powers(FACTOR, len(data)), out=sums[1:])
        shift = powers(pow(FACTOR, -1, 1 << 64), len(data))
        return starts, mixed((sums[ends] - sums[starts]) * shift[starts])


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of each run of `length` consecutive words."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.full(n, length, np.uint64)
    for k in range(length):
        out = out * np.uint64(FACTOR) + hashes[k: k + n]
    return mixed(out)


def inside(counts: np.ndarray, length: int) -> np.ndarray:
    """Where runs of `length` words start that lie within one text."""
    fits = np.maximum(counts - length + 1, 0)
    before = np.cumsum(counts) - counts
    return np.arange(fits.sum()) - np.repeat(np.cumsum(fits) - fits, fits) + np.repeat(before, fits)
