"""Binary files that tasks write to, and read from, the shared work folder."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyarrow import fs


@contextmanager
def new_file(folder: str, suffix: str):
    """A new file in ``folder`` as ``(stream, path)``.

    Each attempt of a task writes under a name of its own. Only names that
    reach a committed table count, so a lost or repeated attempt does no harm.
    """
    system, root = fs.FileSystem.from_uri(_uri(folder))
    system.create_dir(root, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    with system.open_output_stream(f"{root}/{name}", compression=None) as stream:
        yield stream, f"{folder}/{name}"


def open_file(path: str):
    """A file of ``new_file`` as a stream of its bytes."""
    system, place = fs.FileSystem.from_uri(_uri(path))
    return system.open_input_stream(place, compression=None)


def _uri(path: str) -> str:
    return path.replace("file:/", "file:///", 1) if path.startswith("file:/") and not path.startswith("file://") else path
