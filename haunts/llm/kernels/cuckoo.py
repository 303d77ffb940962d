"""A cuckoo filter over 64-bit hashes."""

from __future__ import annotations

import numpy as np

SLOTS_PER_BUCKET = 4
_MAX_EVICTIONS = 500
# An odd multiplier that spreads a fingerprint over the bits of a bucket index.
_HASH_MULTIPLIER = 0x5BD1E995


class CuckooFilter:
    """A probabilistic set with deletion, no false negatives and a false positive rate of about 1 in 8,000.

    Each item's 16-bit fingerprint is stored in one of two buckets. Either bucket can be derived from the other and
    the fingerprint, so an entry can be relocated without knowing the original item.
    """

    def __init__(self, content: bytes) -> None:
        self._buckets = (
            np.frombuffer(content, "<u2").reshape(-1, SLOTS_PER_BUCKET).copy()
        )
        self._mask = len(self._buckets) - 1

    @classmethod
    def of(cls, hashes: np.ndarray) -> CuckooFilter:
        """Build a filter containing ``hashes``, with capacity for at least 50% more."""
        n_buckets = 1 << (len(hashes) // 2).bit_length()
        while not (
            cuckoo_filter := cls(bytes(2 * SLOTS_PER_BUCKET * n_buckets))
        ).insert(hashes):
            n_buckets *= 2
        return cuckoo_filter

    def to_bytes(self) -> bytes:
        return self._buckets.tobytes()

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        fingerprints, primary_buckets = self._locate(hashes)
        slots = np.hstack(
            [
                self._buckets[primary_buckets],
                self._buckets[self._other(primary_buckets, fingerprints)],
            ]
        )
        return (slots == fingerprints[:, None]).any(axis=1)

    def insert(self, hashes: np.ndarray) -> bool:
        """Insert new hashes. Return False if the filter overflowed and must be rebuilt."""
        return all(
            map(self._insert, *(array.tolist() for array in self._locate(hashes)))
        )

    def remove(self, hashes: np.ndarray) -> None:
        """Remove hashes, all of which must be present in the filter."""
        for fingerprint, bucket in zip(
            *(array.tolist() for array in self._locate(hashes))
        ):
            if not self._replace(bucket, fingerprint, 0):
                self._replace(self._other(bucket, fingerprint), fingerprint, 0)

    def _insert(self, fingerprint: int, bucket: int) -> bool:
        if self._replace(bucket, 0, fingerprint):
            return True
        for eviction in range(_MAX_EVICTIONS):
            bucket = self._other(bucket, fingerprint)
            if self._replace(bucket, 0, fingerprint):
                return True
            slot = (fingerprint + eviction) % SLOTS_PER_BUCKET
            fingerprint, self._buckets[bucket, slot] = (
                int(self._buckets[bucket, slot]),
                fingerprint,
            )
        return False

    def _replace(self, bucket: int, old: int, new: int) -> bool:
        slots = self._buckets[bucket].tolist()
        if old in slots:
            self._buckets[bucket, slots.index(old)] = new
        return old in slots

    def _locate(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return fingerprints and primary bucket indices. Fingerprints are never 0, which marks an empty slot."""
        return (hashes >> 40) % 0xFFFF + 1, hashes & self._mask

    def _other(self, bucket, fingerprint):
        return bucket ^ ((fingerprint * _HASH_MULTIPLIER >> 8) & self._mask)
