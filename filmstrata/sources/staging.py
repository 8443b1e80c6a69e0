"""Commit staged writes to a table's folder.

Spark's built-in overwrite clears the folder first, so a job that reads the table it replaces, or that
fails midway, loses data. Instead, Spark writes to a staging folder next to the table, and only a complete
write is renamed into place. A manifest records the pending change, so the next run can finish its renames.

Layout for a table at ``path``:

    path.changes/pending.json         the manifest, while renames are pending
    path.changes/<change>/rows        the staged Spark output
    path.changes/<change>/replaced    an archive of the replaced files; nothing is ever deleted
    path/.batches/<batch id>.json     the manifest of an appended batch, retained to make appends idempotent
"""

import json
import logging
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field
from datetime import datetime, timezone
from typing import Any
from urllib.parse import quote

from filmstrata.sources.filesystem import FileSystem

_LOG = logging.getLogger(__name__)

# Renames are I/O-bound, so they run concurrently.
_RENAMES_PER_THREAD = 64
_MAX_THREADS = 32


def _generate_unique_name() -> str:
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"


@dataclass(frozen=True)
class TableChange:
    """A write that overwrites the whole table folder, replaces the ``outgoing`` paths in it, or only appends."""

    whole_folder: bool = False
    outgoing: Sequence[str] = ()
    batch_id: str | None = None
    receipt: Mapping[str, Any] = field(default_factory=dict)
    name: str = field(default_factory=_generate_unique_name)


class StagingArea:
    """The folder next to a table where writes are staged before they are committed."""

    def __init__(self, files: FileSystem, table_path: str):
        self._files = files
        self._table = table_path.rstrip("/")
        self._pending = f"{self._table}.changes/pending.json"

    def rows_folder(self, change: TableChange) -> str:
        """Return the staging path that Spark writes the change's rows to."""
        return self._path_of(change, "rows")

    def mark_complete(self, change: TableChange) -> None:
        """Publish the manifest of a staged write. From here on the change is committed, even if the job fails."""
        manifest_path = self._path_of(change, "note.json")
        self._files.write_text(manifest_path, json.dumps(asdict(change)))
        self._files.rename(manifest_path, self._pending)

    def finish_pending(self) -> bool:
        """Apply pending renames, skipping those already done. Return whether a change was pending."""
        change = self._read_note(self._pending)
        if change is None:
            return False
        self._make_way(change)
        self._rename_all(self._moves_in(self.rows_folder(change), self._table))
        if change.batch_id is None:
            self._files.rename(self._pending, self._path_of(change, "note.json"))
        else:
            self._files.make_folder(f"{self._table}/.batches")
            self._files.rename(self._pending, self._batch_note(change.batch_id))
        _LOG.info("%s: change %s is in place", self._table, change.name)
        return True

    def change_of_batch(self, batch_id: str) -> TableChange | None:
        """Return the change that appended a batch, or ``None`` if there was none."""
        return self._read_note(self._batch_note(batch_id))

    def _make_way(self, change: TableChange) -> None:
        archive_path = self._path_of(change, "replaced")
        if change.whole_folder and not self._files.exists(archive_path):
            self._files.rename(self._table, archive_path)
        if change.outgoing:
            self._files.make_folder(archive_path)
            already_archived = set(self._files.names_in(archive_path))
            archive_names = {path: path.replace("/", "+") for path in change.outgoing}
            pending_moves = (
                (path, name)
                for path, name in archive_names.items()
                if name not in already_archived
            )
            self._rename_all(
                (f"{self._table}/{path}", f"{archive_path}/{name}")
                for path, name in pending_moves
            )

    def _moves_in(self, source: str, target: str) -> Iterator[tuple[str, str]]:
        """Yield the renames that move a folder, merging it recursively if the target already exists."""
        if not self._files.exists(target):
            yield source, target
            return
        existing_names = set(self._files.names_in(target))
        for name in self._files.names_in(source):
            move = f"{source}/{name}", f"{target}/{name}"
            yield from self._moves_in(*move) if name in existing_names else [move]

    def _rename_all(self, moves: Iterable[tuple[str, str]]) -> None:
        moves = list(moves)
        num_threads = min(len(moves) // _RENAMES_PER_THREAD, _MAX_THREADS)
        with ThreadPoolExecutor(max(num_threads, 1)) as pool:
            list(
                (pool.map if num_threads > 1 else map)(
                    lambda move: self._files.rename(*move), moves
                )
            )

    def _read_note(self, path: str) -> TableChange | None:
        return (
            TableChange(**json.loads(self._files.read_text(path)))
            if self._files.exists(path)
            else None
        )

    def _path_of(self, change: TableChange, entry: str) -> str:
        return f"{self._table}.changes/{change.name}/{entry}"

    def _batch_note(self, batch_id: str) -> str:
        return f"{self._table}/.batches/{quote(batch_id, safe='')}.json"
