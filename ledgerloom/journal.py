"""A commit log for atomic updates to a small amount of state on shared storage."""

import json
import uuid
from typing import Any

from ledgerloom.storage import Storage


class Journal:
    """Versioned JSON records in ``{folder}/_journal``; the latest holds the current state.

    Each record is written to a hidden file and then renamed, so readers never see a partial write.
    Records are never overwritten: if two writers commit from the same version, the second fails.
    """

    def __init__(self, storage: Storage, folder: str) -> None:
        self._storage = storage
        self._folder = f"{folder}/_journal"
        self.length = self._count()
        self.state: dict[str, Any] = (
            json.loads(storage.read_text(self._record(self.length)))
            if self.length
            else {}
        )

    def commit(self, **changes: Any) -> None:
        """Merge ``changes`` into the current state and commit the result as a new version."""
        state = self.state | changes
        temp_path = f"{self._folder}/_{uuid.uuid4().hex}"
        self._storage.create(temp_path, json.dumps(state))
        self._storage.move(temp_path, self._record(self.length + 1))
        self.state, self.length = state, self.length + 1

    def _record(self, version: int) -> str:
        return f"{self._folder}/{version:010d}.json"

    def _count(self) -> int:
        """Find the latest version by exponential search, since listing a long journal is slow."""
        version, step = 0, 1
        while self._storage.exists(self._record(version + step)):
            version, step = version + step, 2 * step
        while step := step // 2:
            version += step * self._storage.exists(self._record(version + step))
        return version
