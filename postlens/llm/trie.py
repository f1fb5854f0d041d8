"""A compact trie of two-word sequences: each word, the words before it, and a value.

The first level lists words and, as monotone pointers, where each word's children start.
The second holds the children, each the rank of a preceding word; adding the parent's
offset makes the ranks of all parents one monotone sequence.  Both sequences are
Elias-Fano coded, and the values are quantised to one byte.  The levels lie in an unnamed
temporary file and are mapped into memory, so the system can evict them.
"""

from __future__ import annotations

import tempfile

import numpy as np

LEVELS = 255             # different quantised values; code 0 stands for "not in the trie"


def mapped(arrays: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """The same arrays backed by a file that vanishes with the last use."""
    with tempfile.TemporaryFile() as file:
        places = {}
        for name, array in arrays.items():
            file.write(b"\0" * (-file.tell() % 8))
            places[name] = file.tell()
            file.write(np.ascontiguousarray(array).tobytes())
        file.write(b"\0" * 8)
        file.flush()
        whole = np.memmap(file, np.uint8, "r")
    return {name: whole[places[name]:places[name] + array.nbytes].view(array.dtype)
            for name, array in arrays.items()}


class EliasFano:
    """A monotone sequence in about ``2 + log2(universe / n)`` bits a number."""

    def __init__(self, values: np.ndarray, universe: int):
        self.n = len(values)
        self.low_bits = min(56, max(0, (universe // max(1, self.n)).bit_length() - 1))
        values = values.astype(np.uint64)
        bits = (values[:, None] >> np.arange(self.low_bits, dtype=np.uint64)) & np.uint64(1)
        low = np.packbits(bits.astype(np.uint8).ravel(), bitorder="little")
        ones = (values >> np.uint64(self.low_bits)).astype(np.int64) + np.arange(self.n)
        size = self.n + (universe >> self.low_bits) + 1
        high = np.zeros(-(-size // 64) * 64, np.uint8)
        high[ones] = 1
        high = np.packbits(high, bitorder="little").view(np.uint64)
        before = np.cumsum(np.bitwise_count(high), dtype=np.int64)
        arrays = mapped({"low": np.concatenate([low, np.zeros(8, np.uint8)]), "high": high,
                         "before": np.concatenate([[0], before])})
        self.high, self.before = arrays["high"], arrays["before"]
        self.windows = np.ndarray(len(arrays["low"]) - 7, np.uint64, arrays["low"], strides=(1,))

    def _select(self, k: np.ndarray, bit: int) -> np.ndarray:
        """Position of the ``k``-th (from 0) one or zero among the high bits."""
        counts = self.before if bit else np.arange(len(self.before)) * 64 - self.before
        word = np.searchsorted(counts, k, "right") - 1
        left = k - counts[word]
        bits = self.high[word] if bit else ~self.high[word]
        at = np.zeros(len(k), np.uint64)
        for step in (32, 16, 8, 4, 2, 1):
            half = np.bitwise_count((bits >> at) & np.uint64((1 << step) - 1))
            onward = left >= half
            left = np.where(onward, left - half, left)
            at += np.where(onward, np.uint64(step), np.uint64(0))
        return word * 64 + at.astype(np.int64)

    def _low(self, k: np.ndarray) -> np.ndarray:
        bit = k * self.low_bits
        found = self.windows[bit >> 3] >> (bit & 7).astype(np.uint64)
        return found & np.uint64((1 << self.low_bits) - 1)

    def get(self, k: np.ndarray) -> np.ndarray:
        """The numbers at places ``k``."""
        high = (self._select(k, 1) - k).astype(np.uint64)
        return ((high << np.uint64(self.low_bits)) | self._low(k)).astype(np.int64)

    def successor(self, wanted: np.ndarray) -> np.ndarray:
        """Place of the first number not below each wanted one; ``n`` if there is none."""
        high = wanted >> self.low_bits
        low = (wanted & ((1 << self.low_bits) - 1)).astype(np.uint64)
        start = np.where(high > 0, self._select(np.maximum(high - 1, 0), 0) + 1 - high, 0)
        end = self._select(high, 0) - high
        while (open_ := start < end).any():
            middle = (start + end) >> 1
            less = self._low(np.minimum(middle, self.n - 1)) < low
            start = np.where(open_ & less, middle + 1, start)
            end = np.where(open_ & ~less, middle, end)
        return start


class PairTrie:
    """Values of (word, previous word) pairs."""

    def __init__(self, words: np.ndarray, previous: np.ndarray, values: np.ndarray):
        """Pairs in ascending order of word, then previous word, without repeats."""
        first = np.ones(len(words), bool)
        first[1:] = words[1:] != words[:-1]
        low = values.min(initial=0.0)
        step = max((values.max(initial=0.0) - low) / LEVELS, 1e-12)
        codes = np.minimum((values - low) / step, LEVELS - 1).astype(np.int64) + 1
        members = np.maximum(np.bincount(codes, minlength=LEVELS + 1), 1)
        self.code_values = np.bincount(codes, values, LEVELS + 1) / members
        contexts = np.unique(previous)
        arrays = mapped({"words": words[first], "contexts": contexts, "codes": codes.astype(np.uint8)})
        self.words, self.contexts, self.codes = arrays["words"], arrays["contexts"], arrays["codes"]
        self.starts = EliasFano(np.append(np.flatnonzero(first), len(words)), len(words) + 1)
        offsets = (np.cumsum(first) - 1) * len(contexts)
        self.children = EliasFano(offsets + np.searchsorted(contexts, previous),
                                  len(self.words) * len(contexts) + 1)

    def find(self, words: np.ndarray, previous: np.ndarray) -> np.ndarray:
        """Code of each pair's value in ``code_values``; 0 for pairs not in the trie."""
        codes = np.zeros(len(words), np.uint8)
        if not len(self.codes):
            return codes
        word = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        context = np.minimum(np.searchsorted(self.contexts, previous), len(self.contexts) - 1)
        known = np.flatnonzero((self.words[word] == words) & (self.contexts[context] == previous))
        word, context = word[known], context[known]
        wanted = word * len(self.contexts) + context
        place = self.children.successor(wanted)
        inside = place < self.starts.get(word + 1)
        known, place, wanted = known[inside], place[inside], wanted[inside]
        same = self.children.get(place) == wanted
        codes[known[same]] = self.codes[place[same]]
        return codes
