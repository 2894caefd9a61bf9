"""Minimal perfect hashing: numbers a known set of keys 0 to n-1 without gaps, and recognises all others.

Keys fall into small buckets.  Bucket by bucket, the largest first, a seed is searched that sends its keys to
free numbers; a bucket with one key names its number directly.  The keys are stored by number, so a
lookup compares the key it was given with the one that has the number.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import xxhash

_U = np.uint64
_STEP, _MIX = _U(0x9E3779B97F4A7C15), _U(0xBF58476D1CE4E5B9)


def _hashes(keys: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    both = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, keys)), dtype="<u8").reshape(-1, 2)
    return both[:, 0], both[:, 1]


def _number(hashes: np.ndarray, seed: np.ndarray, size: int) -> np.ndarray:
    mixed = (hashes ^ (seed.astype(_U) * _STEP)) * _MIX
    mixed ^= mixed >> _U(32)
    return ((mixed * _STEP) >> _U(11)) % _U(size)


@dataclass
class PerfectHash:
    """``seeds`` has one entry per bucket; a negative one, -1 - n, names the number n."""

    seeds: np.ndarray
    keys: np.ndarray

    @classmethod
    def build(cls, keys: list[bytes]) -> PerfectHash:
        """Number distinct ``keys``."""
        size = len(keys)
        which, spread = _hashes(keys)
        buckets = size // 4 + 1
        of = (which % _U(buckets)).astype(np.int64)
        order = np.argsort(of, kind="stable")
        members = np.split(order, np.searchsorted(of[order], np.arange(1, buckets)))
        seeds, taken, numbers = np.zeros(buckets, dtype=np.int64), np.zeros(size, dtype=bool), np.empty(size, dtype=np.int64)
        by_size = sorted(range(buckets), key=lambda b: -len(members[b]))
        for b in (b for b in by_size if len(members[b]) > 1):
            seed, own = 0, spread[members[b]]
            while True:
                tried = np.arange(seed, seed + 64)
                slots = np.sort(_number(own[None, :], tried[:, None], size), axis=1)
                fits = ~taken[slots].any(axis=1) & (slots[:, 1:] != slots[:, :-1]).all(axis=1)
                if fits.any():
                    seeds[b] = tried[fits.argmax()]
                    break
                seed += 64
            numbers[members[b]] = _number(own, np.full(len(own), seeds[b]), size)
            taken[numbers[members[b]]] = True
        single = [b for b in by_size if len(members[b]) == 1]
        for b, free in zip(single, np.flatnonzero(~taken), strict=True):
            seeds[b], numbers[members[b][0]] = -1 - free, free
        stored = np.empty(size, dtype=object)
        stored[numbers] = keys
        return cls(seeds, stored)

    def numbers_of(self, keys: list[bytes]) -> np.ndarray:
        """The number of each key, -1 for those that are not in the set."""
        if not len(self.keys) or not keys:
            return np.full(len(keys), -1)
        which, spread = _hashes(keys)
        seeds = self.seeds[(which % _U(len(self.seeds))).astype(np.int64)]
        numbers = np.where(seeds < 0, -1 - seeds, _number(spread, np.maximum(seeds, 0), len(self.keys)).astype(np.int64))
        asked = np.empty(len(keys), dtype=object)
        asked[:] = keys
        return np.where(self.keys[numbers] == asked, numbers, -1)
