"""Helpers for reading and writing individual files in a shared folder from inside Spark tasks."""

import posixpath
import re
import uuid
from urllib.parse import quote

from pyarrow import fs


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the file system and path for a qualified URI (see `folders.qualify_path`)."""
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", uri), safe=":/@"))


class TaskFolder:
    """A folder identified by its qualified URI. It is created if missing."""

    def __init__(self, uri: str):
        self._files, self._root = resolve_uri(uri)
        self._files.create_dir(self._root)

    def read(self, name: str) -> bytes | None:
        try:
            with self._files.open_input_stream(
                posixpath.join(self._root, name), compression=None
            ) as stream:
                return stream.read()
        except FileNotFoundError:
            return None

    def write(self, name: str, content: bytes) -> None:
        """Write to a hidden temporary file and rename it, so that a failed task never exposes a partial file."""
        temp_path = posixpath.join(self._root, f".{uuid.uuid4().hex}.draft")
        with self._files.open_output_stream(temp_path, compression=None) as stream:
            stream.write(content)
        self._files.move(temp_path, posixpath.join(self._root, name))
