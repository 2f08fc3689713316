"""Files that tasks write and read themselves, in the folder that all
executors share."""

from __future__ import annotations

import re
import uuid

from pyarrow import NativeFile
from pyarrow.fs import FileSystem


def _locate(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^file:/+", "file:///", uri))


def create(folder: str, suffix: str) -> tuple[str, NativeFile]:
    """A new file of a name never used before, as ``(uri, stream)``. A task that
    is run again writes another file; readers follow the list of the files
    that finished tasks returned, so leftovers of lost tasks are ignored."""
    uri = f"{folder}/{uuid.uuid4().hex}{suffix}"
    files, path = _locate(uri)
    files.create_dir(path.rpartition("/")[0], recursive=True)
    return uri, files.open_output_stream(path, compression=None)


def open_for_seeking(uri: str) -> NativeFile:
    files, path = _locate(uri)
    return files.open_input_file(path)
