"""A minimal perfect hash over a fixed set of byte strings, using hash-and-displace.

See Belazzougui, Botelho and Dietzfelbinger, "Hash, displace, and compress" (ESA 2009).
"""

from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerloom.llm.arrays import lengths_to_offsets, flatten_bytes, hash_rows, mix64

_SEED_BATCH_SIZE = 32


class PerfectHash:
    """Maps ``n`` distinct keys to the slots 0 to ``n - 1``, without collisions or probing."""

    def __init__(self, keys: pa.Array) -> None:
        hashes = hash_rows(*flatten_bytes(keys))
        if len(keys) == 0 or len(np.unique(hashes)) < len(keys):
            raise ValueError(
                "the keys must be distinct, and there must be at least one"
            )
        self._keys = keys
        self._size = np.uint64(len(keys))
        # A multi-key bucket stores a seed that hashes all its keys to free slots. A single-key
        # bucket stores the bitwise complement of its slot.
        self._seeds = np.zeros(len(keys), np.int64)

        buckets = (hashes % self._size).astype(np.int64)
        bucket_sizes = np.bincount(buckets, minlength=len(keys))
        hashes_by_bucket = hashes[np.argsort(buckets)]
        offsets = lengths_to_offsets(bucket_sizes)
        occupied = np.zeros(len(keys), bool)
        for bucket in np.argsort(-bucket_sizes, kind="stable")[
            : (bucket_sizes > 1).sum()
        ]:
            bucket_hashes = hashes_by_bucket[offsets[bucket] : offsets[bucket + 1]]
            self._seeds[bucket], slots = self._displace(bucket_hashes, occupied)
            occupied[slots] = True
        self._seeds[bucket_sizes == 1] = ~np.flatnonzero(~occupied)
        self._key_in_slot = np.argsort(self.slots(keys))

    def slots(self, values: pa.Array) -> np.ndarray:
        """Return the slot for each value. Values outside the key set map to an arbitrary slot."""
        hashes = hash_rows(*flatten_bytes(values))
        seeds = self._seeds[hashes % self._size]
        return np.where(seeds < 0, ~seeds, self._slot(hashes, seeds))

    def find(self, values: pa.Array) -> np.ndarray:
        """Return each value's index in the original key array, or -1 if it is not a key."""
        positions = self._key_in_slot[self.slots(values)]
        is_match = pc.equal(self._keys.take(positions), values).to_numpy(
            zero_copy_only=False
        )
        return np.where(is_match, positions, -1)

    def _slot(self, hashes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        return (mix64(hashes + seeds.astype(np.uint64)) % self._size).astype(np.int64)

    def _displace(
        self, hashes: np.ndarray, occupied: np.ndarray
    ) -> tuple[int, list[int]]:
        for base_seed in count(0, _SEED_BATCH_SIZE):
            candidate_slots = self._slot(
                hashes, np.arange(base_seed, base_seed + _SEED_BATCH_SIZE)[:, None]
            )
            for seed_offset in np.flatnonzero(~occupied[candidate_slots].any(axis=1)):
                slots = candidate_slots[seed_offset].tolist()
                if len(set(slots)) == len(slots):
                    return base_seed + seed_offset, slots
