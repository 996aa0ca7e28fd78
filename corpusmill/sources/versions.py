"""Publish versioned outputs atomically, so readers never see partial results.

Data is written to a new folder and becomes current when a small numbered manifest references it. An interrupted
run commits nothing and is safe to retry. A long-running job, such as a stream, deletes its own versions once
``KEPT_VERSIONS`` newer ones exist. Data written by other runs is left to the storage retention policy.
"""

import logging
from collections import deque
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

from corpusmill.core.storage import Location, generate_unique_name

# Retain each version for this many commits so that in-flight reads can finish.
KEPT_VERSIONS = 100

log = logging.getLogger(__name__)


class VersionStore:
    """Manage the version manifests of one output location. Concurrent writers are not supported.

    A manifest references its data through ``folder``, or through the ``folder`` of each entry in ``parts``.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.root = Location(spark, output)
        self._manifests = self.root / "_versions"
        self._own_manifests: deque[Location] = deque()
        # Maps each folder created by this instance to the last version that used it (None until the next commit).
        self._own_folders: dict[str, int | None] = {}

    def latest(self) -> dict:
        """Return the current manifest, or an empty dict if nothing has been committed."""
        name = self._manifests.last_name("[0-9]*.json")
        return (self._manifests / name).read_json() if name else {}

    def new_folder(self, label: str) -> str:
        """Return a unique folder name under the root for data that the next commit may reference."""
        name = generate_unique_name(label)
        self._own_folders[name] = None
        return name

    def commit(self, manifest: dict) -> None:
        """Commit ``manifest`` as the current version."""
        version = self.latest().get("version", 0) + 1
        manifest_file = self._manifests / f"{version:012d}.json"
        manifest_file.write_json({**manifest, "version": version})
        self._own_manifests.append(manifest_file)
        self._expire(
            version, {part.get("folder") for part in manifest.get("parts", [manifest])}
        )

    @contextmanager
    def publishing(self) -> Iterator[str]:
        """Yield a new folder path and commit it as the current version if the block succeeds."""
        name = self.new_folder("run")
        yield str(self.root / name)
        self.commit({"folder": name})
        log.info("published %s/%s", self.root, name)

    def _expire(self, version: int, active_folders: set[str]) -> None:
        while len(self._own_manifests) > KEPT_VERSIONS:
            self._own_manifests.popleft().remove()
        for name, last_used_version in list(self._own_folders.items()):
            if last_used_version is None or name in active_folders:
                self._own_folders[name] = version
            elif last_used_version <= version - KEPT_VERSIONS:
                (self.root / name).remove()
                del self._own_folders[name]


def publish(spark: SparkSession, output: str) -> AbstractContextManager[str]:
    """Yield a new folder path under ``output`` and commit it as the current version if the block succeeds."""
    return VersionStore(spark, output).publishing()


def current_version_path(spark: SparkSession, output: str) -> str:
    """Return the folder path of the current version of ``output``."""
    store = VersionStore(spark, output)
    manifest = store.latest()
    if not manifest:
        raise FileNotFoundError(f"nothing has been published in {output}")
    return str(store.root / manifest["folder"])
