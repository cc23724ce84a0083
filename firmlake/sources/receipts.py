"""Commit markers that record which inputs a table was built from, so that a restart can skip completed tables."""

import hashlib
import json
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from firmlake.sources.files import FileEntry, Files
from firmlake.sources.tables import STATE, Layout

log = logging.getLogger(__name__)


def fingerprint_files(files: Sequence[FileEntry]) -> str:
    """Return a SHA-256 digest of the file names, sizes and modification times."""
    listing = json.dumps([(entry.name, entry.size, entry.modified) for entry in files])
    return hashlib.sha256(listing.encode()).hexdigest()


class CommitMarker:
    """A marker file for one table, written only after the table itself has been committed.

    It records the versions of the table and its ``inputs``, so a table that is partially written, was
    modified later, or was built from another delivery is never treated as complete.
    """

    def __init__(
        self,
        spark: SparkSession,
        layout: Layout,
        layer: str,
        name: str,
        inputs: Sequence[str],
    ) -> None:
        self._files = Files(spark)
        self._table = layout.path(layer, name)
        self._path = layout.path(STATE, "receipts", f"{layer}.{name}.json")
        self._inputs = list(inputs)

    def issue(self) -> None:
        """Record that the current table version was built from the inputs."""
        self._files.write_line(self._path, self._text())

    def holds(self) -> bool:
        """Return whether the marker matches the inputs and the current table version."""
        is_complete = self._files.read_line(self._path) == self._text()
        if is_complete:
            log.info("%s is already finished", self._table)
        return is_complete

    def _text(self) -> str:
        return json.dumps(
            {"inputs": self._inputs, "table": self._files.version(self._table)}
        )
