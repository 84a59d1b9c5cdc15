"""Binary files in the shared folder, written and read from inside tasks.

Spark has no sink for binary formats of one's own, so tasks write them with
pyarrow's file systems, which reach local and object storage alike. A task
attempt writes under a name of its own and reports that name in its output
rows; files of attempts whose rows were not kept are simply never read.
"""

from __future__ import annotations

import uuid

from pyarrow import fs


def _resolve(location: str) -> tuple[fs.FileSystem, str]:
    if location.startswith("file:/") and not location.startswith("file://"):
        location = "file://" + location[len("file:"):]
    if "://" not in location:
        return fs.LocalFileSystem(), location
    return fs.FileSystem.from_uri(location)


def new_file_name(folder: str, suffix: str) -> str:
    """A name no other task attempt uses."""
    return f"{folder.rstrip('/')}/{uuid.uuid4().hex}{suffix}"


def write_bytes(location: str, parts) -> None:
    """Write the byte strings in ``parts`` one after another."""
    system, path = _resolve(location)
    system.create_dir(path.rsplit("/", 1)[0], recursive=True)
    with system.open_output_stream(path, compression=None) as out:
        for part in parts:
            out.write(part)


def open_for_reading(location: str):
    """A seekable file."""
    system, path = _resolve(location)
    return system.open_input_file(path)
