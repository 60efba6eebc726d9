"""Atomic, manifest-based commits on plain files.

Spark's overwrite mode deletes the old files before the new ones are complete. Instead, a job
writes to a new directory and then commits a small versioned manifest listing the active
directories. Readers use the latest manifest, so an interrupted job leaves the previous version
intact. Committed files are never modified or deleted.
"""

import uuid
from bisect import bisect_left

from pyspark.sql import SparkSession

from tillproof.sources.filesystem import Folder


class ManifestStore:
    """Versioned manifests under a path, as of construction or this instance's last ``publish``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = str(path).rstrip("/")
        self._manifests = Folder(spark, f"{self.path}/manifests")
        self.version = self._newest_version()
        self.manifest = (
            self._manifests.read_json(_manifest_file_name(self.version))
            if self.version
            else {}
        )

    def new_data_folder(self) -> str:
        """Generate a unique data directory name for the next version, relative to ``path``."""
        return f"data/{self.version + 1:010d}-{uuid.uuid4().hex[:12]}"

    def past_data_folders(self) -> list[str]:
        """List data directories for this version or earlier, which have no writes in progress."""
        names = Folder(self._spark, f"{self.path}/data").names()
        return [f"data/{name}" for name in names if name < f"{self.version + 1:010d}"]

    def publish(self, manifest: dict) -> None:
        """Commit ``manifest`` as the next version; fail if a concurrent writer committed first."""
        self._manifests.create_json(_manifest_file_name(self.version + 1), manifest)
        self.version, self.manifest = self.version + 1, manifest

    def _newest_version(self) -> int:
        """Find the last of the consecutive versions by exponential search, avoiding a listing."""

        def is_unpublished(version: int) -> bool:
            return not self._manifests.holds(_manifest_file_name(version))

        upper_bound = 1
        while not is_unpublished(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unpublished
            )
            - 1
        )


def _manifest_file_name(version: int) -> str:
    return f"{version:010d}.json"
