"""Helpers for measuring a Spark session's disk usage in tests."""

import time
from contextlib import suppress
from pathlib import Path


class ShuffleFileTracker:
    """Track shuffle files that were written after this tracker was created and are still on disk."""

    def __init__(self, spark):
        disk_block_manager = (
            spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
        )
        self.folders = [
            Path(local_dir) for local_dir in disk_block_manager.localDirsString()
        ]
        self.earlier = set(self._paths())

    def _paths(self) -> list[Path]:
        return [
            path
            for local_dir in self.folders
            for path in local_dir.glob("*/shuffle_*.data")
        ]

    def size(self) -> int:
        total_bytes = 0
        for path in set(self._paths()) - self.earlier:
            with suppress(FileNotFoundError):
                total_bytes += path.stat().st_size
        return total_bytes

    def shrink_below(self, limit_bytes: int) -> bool:
        """Return whether usage drops below `limit_bytes` within 10 seconds, as Spark deletes files asynchronously."""
        deadline = time.monotonic() + 10
        while self.size() >= limit_bytes and time.monotonic() < deadline:
            time.sleep(0.1)
        return self.size() < limit_bytes
