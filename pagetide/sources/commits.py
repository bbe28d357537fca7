"""Atomic writes to a folder.

Overwriting in place loses data if the job fails, and appending duplicates rows when a batch is
retried. Each write therefore goes to a new subfolder and is committed by creating an empty
marker file. This module never deletes anything; ``superseded`` lists the paths safe to expire.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession

from pagetide.operators.merges import WRITE_NUMBER_COL
from pagetide.sources.folders import Folder

CHANGE = "change"
SNAPSHOT = "snapshot"
_NO_LABEL = "_"

WriteFn = Callable[[str], None]


class Commit(NamedTuple):
    """A completed write. A snapshot supersedes all commits up to and including its number."""

    number: int
    kind: str
    label: str
    attempt: str

    @property
    def marker(self) -> str:
        """The marker file name. Names sort in commit order."""
        return f"{self.number:010d}.{self.kind}.{self.label}.{self.attempt}"


class CommitLog:
    """The commit log for a folder. Supports one writer at a time and any number of readers."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._markers = Folder(spark, f"{self.path}/_commits")

    def live(self) -> list[Commit]:
        """Return the latest snapshot, if any, and the changes committed after it."""
        history = self._history()
        return history[_latest_snapshot_index(history) :]

    def superseded(self) -> list[str]:
        """Return the folder and marker paths no longer needed by new readers or a retried batch."""
        history = self._history()
        old_commits = history[: _latest_snapshot_index(history)]
        labelled = [commit for commit in history if commit.label != _NO_LABEL]
        markers = (
            commit.marker for commit in old_commits if commit not in labelled[-1:]
        )
        return [
            *map(self.folder, old_commits),
            *(f"{self._markers.path}/{name}" for name in markers),
        ]

    def folder(self, commit: Commit) -> str:
        """Return the commit's data path. Spark reads the commit number as a partition column."""
        return (
            f"{self.path}/{WRITE_NUMBER_COL}={commit.number}/attempt={commit.attempt}"
        )

    def add(self, write_fn: WriteFn, kind: str, label: str | None = None) -> bool:
        """Run ``write_fn`` on a new folder and commit it, unless ``label`` is already committed."""
        if label and not label.replace("-", "").isalnum():
            raise ValueError(
                f"A label holds only letters, digits and hyphens, not {label!r}."
            )
        history = self._history()
        if any(commit.label == label for commit in history):
            return False
        self._commit(
            write_fn, history[-1].number + 1 if history else 0, kind, label or _NO_LABEL
        )
        return True

    def summarize(self, write_fn: WriteFn, through: Commit) -> None:
        """Commit a snapshot of all commits up to ``through`` inclusive. Later changes stay live."""
        self._commit(write_fn, through.number, SNAPSHOT, _NO_LABEL)

    def _history(self) -> list[Commit]:
        parts = (name.split(".") for name in self._markers.names() if name[0].isdigit())
        return [Commit(int(number), *rest) for number, *rest in parts]

    def _commit(self, write_fn: WriteFn, number: int, kind: str, label: str) -> None:
        commit = Commit(number, kind, label, f"a{uuid.uuid4().hex[:12]}")
        write_fn(self.folder(commit))
        self._markers.write_text(commit.marker)


def _latest_snapshot_index(history: list[Commit]) -> int:
    return max(
        (i for i, commit in enumerate(history) if commit.kind == SNAPSHOT), default=0
    )
