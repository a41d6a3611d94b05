"""Multi-member gzip files on shared storage that tasks append to and read by offset."""

import uuid
import zlib
from types import TracebackType
from typing import NamedTuple, Self
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem

_GZIP_WBITS = 31
_COMPRESSION_LEVEL = 3


class BlockLocation(NamedTuple):
    """The file name and byte range of a gzip member."""

    file: str
    offset: int
    length: int


class BlockWriter:
    """Appends gzip members to new files in a directory, rolling over after ``file_bytes``.

    File names are unique, so task attempts never collide, and each file stays hidden until it is
    complete. A file is part of the output only once a committed table references it.
    """

    def __init__(
        self, folder: str, suffix: str, file_bytes: float = float("inf")
    ) -> None:
        self._files, self._folder = _resolve_filesystem(folder)
        self._suffix = suffix
        self._file_bytes = file_bytes
        self._stream: pa.NativeFile | None = None
        self._name, self._size = "", 0

    def append(self, content: bytes) -> BlockLocation:
        """Write ``content`` as a single gzip member and return its location."""
        if self._size >= self._file_bytes:
            self._finish()
        if self._stream is None:
            self._name = f"{uuid.uuid4().hex}{self._suffix}"
            self._files.create_dir(self._folder)
            self._stream = self._files.open_output_stream(self._hidden, None, 1 << 20)
        compressed = zlib.compress(content, _COMPRESSION_LEVEL, _GZIP_WBITS)
        location = BlockLocation(self._name, self._size, self._stream.write(compressed))
        self._size += location.length
        return location

    @property
    def _hidden(self) -> str:
        return f"{self._folder}/.{self._name}.open"

    def _finish(self) -> None:
        self._stream.close()
        self._files.move(self._hidden, f"{self._folder}/{self._name}")
        self._stream, self._size = None, 0

    def __enter__(self) -> Self:
        return self

    def __exit__(
        self,
        kind: type[BaseException] | None,
        error: BaseException | None,
        traceback: TracebackType | None,
    ) -> None:
        if self._stream is None:
            return
        if error is None:
            self._finish()
        else:
            self._stream.close()
            self._files.delete_file(self._hidden)


class BlockReader:
    """Reads each gzip member with a single range read, keeping the most recent file open."""

    def __init__(self, folder: str) -> None:
        self._files, self._folder = _resolve_filesystem(folder)
        self._name, self._file = None, None

    def read(self, file: str, offset: int, length: int) -> bytes:
        """Read and decompress a gzip member, verifying its checksum."""
        if file != self._name:
            self.close()
            self._name, self._file = file, self._files.open_input_file(
                f"{self._folder}/{file}"
            )
        return zlib.decompress(self._file.read_at(length, offset), _GZIP_WBITS)

    def close(self) -> None:
        """Close the open file, if there is one."""
        if self._file is not None:
            self._file.close()


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))
