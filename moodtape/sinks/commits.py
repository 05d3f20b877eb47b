"""Commit log: numbered JSON manifests that list a dataset's current data directories."""

from __future__ import annotations

import json
import logging
import posixpath
import uuid
from bisect import bisect_left
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from moodtape.session import resolve_hadoop_path

log = logging.getLogger(__name__)

# Commit metadata key listing older directories that a job retains for rollback.
RETAINED_FOLDERS_KEY = "spared_folders"

_GLOB_CHARACTERS = set("*?[]{}\\")


@dataclass(frozen=True)
class Commit:
    """A manifest of dataset-relative ``folders`` and the last run or batch in them (``progress``).

    ``notes`` holds any additional metadata that the writer commits with the data.
    """

    number: int = 0
    folders: list[str] = field(default_factory=list)
    progress: int | None = None
    notes: dict[str, Any] = field(default_factory=dict)


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer committed first. A dataset supports one writer at a time."""


class CommitLog:
    """The commit log of the dataset at ``path``, on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, path: str):
        if _GLOB_CHARACTERS & set(path):
            raise ValueError(
                f"Spark could write to {path}, but would read it as a pattern"
            )
        self.path = path
        self._root, self._fs = resolve_hadoop_path(spark, path)

    def latest(self) -> Commit:
        """Return the latest commit, or an empty one if the dataset doesn't exist yet."""
        # Commit numbers are contiguous, so exponential search avoids listing a long log.
        upper_bound = 1
        while self._exists(upper_bound):
            upper_bound *= 2
        first_missing = bisect_left(
            range(upper_bound),
            True,
            lo=upper_bound // 2 + 1,
            key=lambda number: not self._exists(number),
        )
        if first_missing == 1:
            return Commit()
        stream = self._fs.open(self._note(first_missing - 1))
        try:
            return Commit(**json.loads(bytes(stream.readAllBytes())))
        finally:
            stream.close()

    def publish(
        self,
        base: Commit,
        folders: list[str],
        progress: int | None = None,
        metadata: Mapping[str, Any] | None = None,
    ) -> Commit:
        """Commit ``folders`` as the dataset's next version after ``base``, in a single rename."""
        progress = base.progress if progress is None else progress
        commit = Commit(
            base.number + 1, folders, progress, {**base.notes, **(metadata or {})}
        )
        temp_path = self._at(f"commits/draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path)
        try:
            stream.write(json.dumps(asdict(commit), indent=1).encode())
        finally:
            stream.close()
        if self._exists(commit.number) or not self._fs.rename(
            temp_path, self._note(commit.number)
        ):
            raise ConcurrentWriteError(
                f"commit {commit.number} of {self.path} already exists"
            )
        log.info("%s is at commit %d", self.path, commit.number)
        return commit

    def new_folder(self) -> str:
        """Generate a unique relative path for a new data directory."""
        return f"data/{uuid.uuid4().hex}"

    def find(self, pattern: str) -> list[str]:
        """Return the relative paths inside the dataset that match a glob pattern."""
        depth = pattern.count("/") + 1
        matches = self._fs.globStatus(self._at(pattern)) or []
        return [
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        ]

    def superseded(self) -> list[str]:
        """List data directories unreferenced by the latest commit, for a retention job to remove.

        That job should skip recent ones, which an active reader or writer may still be using.
        """
        current = self.latest()
        if not current.number:
            raise FileNotFoundError(f"{self.path} has no commits")
        referenced = {*current.folders, *current.notes.get(RETAINED_FOLDERS_KEY, ())}
        referenced_parents = {posixpath.dirname(folder) for folder in referenced}
        candidates = []
        for folder in self.find("data/*"):
            candidates += (
                self.find(f"{folder}/*=*") if folder in referenced_parents else [folder]
            )
        return [
            f"{self.path}/{folder}" for folder in sorted(set(candidates) - referenced)
        ]

    def _at(self, relative_path: str) -> JavaObject:
        return self._root.suffix(f"/{relative_path}")

    def _note(self, commit_number: int) -> JavaObject:
        return self._at(f"commits/{commit_number:010d}.json")

    def _exists(self, commit_number: int) -> bool:
        return self._fs.exists(self._note(commit_number))
