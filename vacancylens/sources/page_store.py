"""Read and write individual page files by name inside tasks, since Spark's writers cannot set output file names."""

import os
import re
import uuid
import zlib
from collections.abc import Iterator
from contextlib import suppress
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple
from urllib.parse import quote

from pyarrow import fs

# Page paths depend on this value, so changing it would stop the collector from finding existing pages.
_NUM_SUBFOLDERS = 256


class FileEntry(NamedTuple):
    """File or folder metadata, with the path relative to the store root."""

    path: str
    is_folder: bool
    size: int
    modified_micros: int


@dataclass(frozen=True)
class PageStore:
    """A folder of page files. ``uri`` includes the scheme, as returned by ``vacancylens.sources.files.qualify_path``.

    Pages are sharded into subfolders by file name hash, so that listing can be parallelized across tasks.
    """

    uri: str

    def read(self, file_name: str) -> bytes | None:
        """Read a page from its subfolder, falling back to the store root. Return None if it is not found."""
        content = self.read_path(f"{_get_subfolder(file_name)}/{file_name}")
        return self.read_path(file_name) if content is None else content

    def read_path(self, path: str) -> bytes | None:
        """Read the file at a path relative to the store root. Return None if it does not exist."""
        file_system, root = self._location
        try:
            with file_system.open_input_file(f"{root}/{path}") as file:
                return file.read()
        except FileNotFoundError:
            return None

    def write(self, file_name: str, content: bytes) -> None:
        """Write to a hidden temporary file and rename it, so that a failed task never leaves a partial page."""
        file_system, root = self._location
        folder = f"{root}/{_get_subfolder(file_name)}"
        file_system.create_dir(folder)
        temp_path = f"{folder}/.{uuid.uuid4().hex}.part"
        with file_system.open_output_stream(temp_path) as file:
            file.write(content)
        file_system.move(temp_path, f"{folder}/{file_name}")

    def entries(self, subfolder: str = "") -> Iterator[FileEntry]:
        """Yield a folder's entries. Local or mounted folders are listed lazily; other stores only list eagerly."""
        file_system, root = self._location
        prefix = f"{subfolder}/" if subfolder else ""
        if isinstance(file_system, fs.LocalFileSystem):
            for entry in os.scandir(f"{root}/{subfolder}"):
                # A collector may rename its temporary file between the listing and the stat call.
                with suppress(FileNotFoundError):
                    status = entry.stat()
                    yield FileEntry(
                        prefix + entry.name,
                        entry.is_dir(),
                        status.st_size,
                        status.st_mtime_ns // 1000,
                    )
        else:
            for entry in file_system.get_file_info(
                fs.FileSelector(f"{root}/{subfolder}")
            ):
                yield FileEntry(
                    prefix + entry.base_name,
                    not entry.is_file,
                    entry.size or 0,
                    (entry.mtime_ns or 0) // 1000,
                )

    @cached_property
    def _location(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(
            quote(re.sub(r"^s3a:", "s3:", self.uri), safe="/:@")
        )


def _get_subfolder(file_name: str) -> str:
    return f"pages-{zlib.crc32(file_name.encode()) % _NUM_SUBFOLDERS:02x}"
