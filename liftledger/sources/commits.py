"""Commit log for publishing written files atomically.

Spark's file writers can leave partial output when a job fails. Each attempt therefore writes to its own folder, and
readers only see the folders listed in the latest commit. A commit is a small, versioned JSON file.
Nothing is overwritten, so concurrent readers are unaffected and failed attempts cannot corrupt the data.
"""

import json

from liftledger.sources.folders import Folder


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer committed first. None of this attempt's output is visible, so it is safe to retry."""


class CommitLog:
    """The commit log of one location. Versions are consecutive and start at 1."""

    def __init__(self, root: Folder):
        self._folder = root / "_commits"

    @staticmethod
    def _name(version: int) -> str:
        return f"{version:010d}.json"

    def latest_version(self) -> int:
        """Return the latest version, or 0 if there are no commits. Uses binary search to avoid listing the log."""
        low, high = 0, 1
        while self._folder.has(self._name(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            low, high = (mid, high) if self._folder.has(self._name(mid)) else (low, mid)
        return low

    def read(self, version: int) -> dict:
        """Read the commit entry for a version."""
        return json.loads(self._folder.read_line(self._name(version)))

    def latest(self) -> dict | None:
        """Return the latest commit entry, or None if the log is empty."""
        version = self.latest_version()
        return self.read(version) if version else None

    def write(self, version: int, entry: dict) -> None:
        """Commit an entry. Raises ``ConcurrentWriteError`` if the version already exists."""
        try:
            self._folder.publish_line(self._name(version), json.dumps(entry))
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{error} was committed by another writer"
            ) from error
