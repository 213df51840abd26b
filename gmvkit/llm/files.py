"""Binary files in the shared folder, reached from tasks by URI."""

from __future__ import annotations

import uuid

import pyarrow.fs as pafs


def locate(uri: str) -> tuple[pafs.FileSystem, str]:
    """File system and path of ``file:/...``, ``hdfs://...``, ``s3://...`` or a plain path."""
    if uri.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + uri[5:].lstrip("/")
    return pafs.FileSystem.from_uri(uri)


class SharedWriter:
    """A file that appears under its name only once it is complete.

    A task that runs again writes the same bytes under the same name.
    """

    def __init__(self, folder: str, name: str):
        self._system, root = locate(folder)
        self._system.create_dir(root, recursive=True)
        self._final = f"{root}/{name}"
        self._part = f"{root}/.{name}.{uuid.uuid4().hex}"
        self._stream = self._system.open_output_stream(self._part)
        self.position = 0

    def write(self, data: bytes) -> int:
        """Append and return the offset at which the data starts."""
        at, self.position = self.position, self.position + len(data)
        self._stream.write(data)
        return at

    def close(self) -> None:
        self._stream.close()
        self._system.move(self._part, self._final)
