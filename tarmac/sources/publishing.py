"""Atomically commit staged files to a folder together with a job's progress.

An incremental job must update a table and record its progress atomically, or a crash between the
two would lose or duplicate rows. Spark first writes to ``_staged``. A single commit marker then
records the job state and the entries to add and remove. A crash before the commit changes nothing;
after it, a restarted job completes the pending moves. Spark ignores names that begin with an
underscore, so readers see an ordinary folder. Only one writer at a time is supported.

Replaced entries are deleted if the current run wrote them. Those written by another run are
archived in ``_retired``, which the folder's owner is responsible for cleaning up.
"""

import json
from collections.abc import Collection, Mapping, Sequence
from contextlib import suppress
from posixpath import dirname
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from tarmac.sources.files import Folder, unique_name

STAGED = "_staged"
MARKERS = "_markers"
RETIRED = "_retired"


class CommitMarker(NamedTuple):
    """A commit's job ``state`` and the entries it adds (``incoming``) or removes (``outgoing``)."""

    number: int
    state: Mapping[str, Any]
    staged: str | None = None
    incoming: Sequence[str] = ()
    outgoing: Sequence[str] = ()


class PublishedFolder:
    """A folder whose entries and job state are committed together."""

    def __init__(self, spark: SparkSession, path: str):
        self.files = Folder(spark, path)
        self._written: set[str] = set()

    def marker(self) -> CommitMarker:
        """Return the latest valid marker. A truncated marker only consumes its version number."""
        versions = [
            int(name.removesuffix(".json")) for name in self.files.names(MARKERS)
        ]
        for version in reversed(versions):
            with suppress(json.JSONDecodeError):
                marker = CommitMarker(
                    **json.loads(self.files.read_text(_marker_path(version)))
                )
                return marker._replace(number=versions[-1])
        return CommitMarker(max(versions, default=0), {})

    def unfinished(self, marker: CommitMarker) -> tuple[list[str], list[str]]:
        """Return the commit's pending additions and pending removals."""
        if not (marker.staged and self.files.has(marker.staged)):
            return [], []
        pending = [
            name
            for name in marker.incoming
            if self.files.has(f"{marker.staged}/{name}")
        ]
        published = set(marker.incoming).difference(pending)
        return pending, [
            name for name in set(marker.outgoing) - published if self.files.has(name)
        ]

    def begin(self) -> tuple[CommitMarker, str]:
        """Complete any interrupted commit and return the latest marker and a new staging path."""
        marker = self.marker()
        self._swap(marker, *self.unfinished(marker))
        return marker, f"{STAGED}/{unique_name('write')}"

    def publish(
        self,
        base_marker: CommitMarker,
        staging_path: str,
        incoming: Sequence[str],
        outgoing: Sequence[str],
        state: Mapping[str, Any],
    ) -> None:
        """Commit entry and state changes on top of ``base_marker``, from which the write began.

        If another run has published since, ``FileExistsError`` is raised and nothing changes.
        """
        marker_paths = [f"{MARKERS}/{name}" for name in self.files.names(MARKERS)]
        if max(marker_paths, default="") > _marker_path(base_marker.number):
            raise FileExistsError(f"Another run has published to {self.files.path}")
        outgoing = [*outgoing, *marker_paths]
        state = {**base_marker.state, **state}
        marker = CommitMarker(
            base_marker.number + 1, state, staging_path, incoming, outgoing
        )
        self.files.create_folder(staging_path)
        self.files.create_text(
            _marker_path(marker.number), json.dumps(marker._asdict())
        )

        owned_entries = (
            self._written
            if _marker_path(base_marker.number) in self._written
            else set()
        )
        for name in owned_entries.intersection(outgoing):
            self.files.discard(name)
        self._swap(marker, incoming, set(outgoing) - owned_entries)
        self.files.discard(staging_path)
        self._written = {
            *owned_entries.difference(outgoing),
            *incoming,
            _marker_path(marker.number),
        }

    def _swap(
        self, marker: CommitMarker, incoming: Collection[str], outgoing: Collection[str]
    ) -> None:
        moves = [(name, f"{RETIRED}/{marker.number:010d}/{name}") for name in outgoing]
        moves += [(f"{marker.staged}/{name}", name) for name in incoming]
        for folder in {dirname(target) for _, target in moves} - {""}:
            self.files.create_folder(folder)
        for source, target in moves:
            self.files.move(source, target)


def _marker_path(version: int) -> str:
    return f"{MARKERS}/{version:010d}.json"
