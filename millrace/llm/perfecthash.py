"""Minimal perfect hashing of a fixed set of terms, with the terms kept for verification.

Level by level, the terms that are left are spread over two bits each. A term that is
alone on its bit keeps it; the others go to the next level. A term's slot is the number
of set bits before its own, so the slots of n terms are exactly 0 to n - 1, for a few
bits per term. A term outside the set can meet a set bit as well, so the term stored for
the slot is compared before the slot counts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

HASH_SEED = 42
LEVELS = 40
WORD_BITS = 64


def term_hashes(terms: list[bytes]) -> np.ndarray:
    """XXH64 of each term, the same that Spark's ``xxhash64`` gives for its text."""
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(term, HASH_SEED) for term in terms), np.uint64, len(terms))


def _places(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
    """A new place below ``size`` at each level, from one hash (the SplitMix64 finaliser)."""
    mixed = hashes + np.uint64(level * 0x9E3779B97F4A7C15 % (1 << 64))
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((mixed ^ (mixed >> np.uint64(31))) % np.uint64(size)).astype(np.int64)


@dataclass
class PerfectHash:
    """``bits`` of all levels in words of 64, the ``sizes`` of the levels in bits, and the
    ``terms`` in the order of their slots."""

    bits: np.ndarray
    sizes: list[int]
    terms: pa.Array

    def __post_init__(self) -> None:
        counts = np.bitwise_count(self.bits).astype(np.int64)
        self.before = np.cumsum(counts) - counts
        placed = int(counts.sum())
        # Terms with equal hashes never part; they follow the others and are looked up by name.
        self.inseparable = {t.as_py(): slot for slot, t in enumerate(self.terms[placed:], placed)}

    @classmethod
    def build(cls, terms: list[bytes]) -> PerfectHash:
        """The perfect hash of distinct terms."""
        hashes = term_hashes(terms)
        left, levels, sizes = np.arange(len(terms)), [], []
        while len(left) and len(sizes) < LEVELS:
            size = -(-2 * len(left) // WORD_BITS) * WORD_BITS
            places = _places(hashes[left], len(sizes), size)
            alone = np.bincount(places, minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little").view(np.uint64))
            sizes.append(size)
            left = left[~alone[places]]
        bits = np.concatenate(levels) if levels else np.zeros(0, np.uint64)
        slots = cls(bits, sizes, pa.array([], pa.binary()))._candidates(hashes)
        slots[left] = np.arange(len(terms) - len(left), len(terms))
        ordered = np.empty(len(terms), object)
        ordered[slots] = terms
        return cls(bits, sizes, pa.array(ordered, pa.binary()))

    def _candidates(self, hashes: np.ndarray) -> np.ndarray:
        """The slot that each hash leads to, -1 where it meets no set bit."""
        slots, open_keys, start = np.full(len(hashes), -1), np.arange(len(hashes)), 0
        for level, size in enumerate(self.sizes):
            places = start + _places(hashes[open_keys], level, size)
            words, within = self.bits[places // WORD_BITS], (places % WORD_BITS).astype(np.uint64)
            hit = (words >> within) & np.uint64(1) == 1
            lower = words & ((np.uint64(1) << within) - np.uint64(1))
            slots[open_keys[hit]] = (self.before[places // WORD_BITS] + np.bitwise_count(lower))[hit]
            open_keys, start = open_keys[~hit], start + size
        return slots

    def slots(self, terms: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """The slot of each term, -1 for terms outside the set."""
        slots = self._candidates(hashes)
        found = np.flatnonzero(slots >= 0)
        same = pc.equal(self.terms.take(pa.array(slots[found])), terms.take(pa.array(found)))
        slots[found[~same.to_numpy(zero_copy_only=False)]] = -1
        if self.inseparable:
            for at in np.flatnonzero(slots < 0):
                slots[at] = self.inseparable.get(terms[int(at)].as_py(), -1)
        return slots
