"""Minimal perfect hashing of integer keys, in numpy.

Keys that hash to a bit of their own on one level are placed there; the others
go on to the next level. A key's slot is the number of set bits before its own,
so n keys take the slots 0 to n - 1, at about three bits a key.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Bits on a level for each key that reaches it.
ROOM = 2


def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """Well-spread 64-bit values of the keys (the SplitMix64 finaliser)."""
    x = keys.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def fingerprints(keys: np.ndarray) -> np.ndarray:
    """32 bits of each key that tell it from keys that were never stored."""
    return (_mix(keys, -1) >> np.uint64(32)).astype(np.uint32)


@dataclass
class PerfectHash:
    """Slots of a fixed set of keys."""

    sizes: np.ndarray  # bits of each level
    words: np.ndarray  # all levels' bits, in 64-bit words
    before: np.ndarray  # set bits before each word

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        """Build for different keys; there may be none."""
        levels = []
        while len(keys):
            bits = np.zeros(-(-ROOM * len(keys) // 64) * 64, bool)
            at = (_mix(keys, len(levels)) % np.uint64(len(bits))).astype(np.int64)
            alone = np.bincount(at, minlength=len(bits))[at] == 1
            bits[at[alone]] = True
            levels.append(bits)
            keys = keys[~alone]
        bits = np.concatenate([np.zeros(0, bool), *levels])
        words = np.packbits(bits, bitorder="little").view("<u8")
        counts = np.bitwise_count(words).astype(np.int64)
        return cls(np.array([len(b) for b in levels], np.int64), words, counts.cumsum() - counts)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key; -1 or any slot for keys that were never stored."""
        slots = np.full(len(keys), -1, np.int64)
        open_, base = np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            at = base + (_mix(keys[open_], level) % np.uint64(size)).astype(np.int64)
            word, bit = self.words[at >> 6], (at & 63).astype(np.uint64)
            found = (word >> bit) & np.uint64(1) == 1
            lower = word & ((np.uint64(1) << bit) - np.uint64(1))
            slots[open_[found]] = (self.before[at >> 6] + np.bitwise_count(lower))[found]
            open_, base = open_[~found], base + size
        return slots
