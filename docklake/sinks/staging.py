"""Staged writes: before being published, rows go to a new folder that is marked complete once written and verified.

Files are never overwritten. An interrupted attempt leaves a folder without a completion marker, which no table reads.
"""

import time
from collections.abc import Callable
from typing import NamedTuple
from uuid import uuid4

from docklake.folders import Folder

_COMPLETE_MARKER = "_COMPLETE"


class Batch(NamedTuple):
    """Idempotency key (stream ID and batch number) for a write that must apply exactly once across retries."""

    writer: str
    number: int

    @property
    def name(self) -> str:
        return f"{self.writer}-{self.number}"


def list_completed_folders(root: Folder, write_id: str = "*") -> list[Folder]:
    """List the staging folders under ``root`` that have a completion marker, oldest first."""
    markers = root.glob(f"{write_id}/*/{_COMPLETE_MARKER}")
    return sorted(
        (root / marker.removesuffix(f"/{_COMPLETE_MARKER}") for marker in markers),
        key=lambda folder: folder.name,
    )


def stage_batch(
    root: Folder, batch: Batch | None, write_fn: Callable[[Folder], None]
) -> Folder:
    """Run ``write_fn`` on a new folder under ``root``, or reuse a folder already completed for the same batch."""
    write_id = batch.name if batch else uuid4().hex
    if batch and (completed_folders := list_completed_folders(root, write_id)):
        return completed_folders[0]
    folder = root / write_id / f"{time.time_ns()}-{uuid4().hex[:8]}"
    write_fn(folder)
    (folder / _COMPLETE_MARKER).touch()
    return folder
