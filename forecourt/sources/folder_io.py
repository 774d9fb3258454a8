"""File I/O for :mod:`forecourt.sources.upload_folder`. All I/O in this module runs on executors."""

import json
import re
import sys
import uuid
from collections.abc import Callable, Iterator
from datetime import UTC
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

from forecourt.sources.csv_blocks import summarize_range, read_range_with_header

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FileEntry = dict[str, Any]

# Suffix of the JSON sidecar file that stores the upload ID and object key of the matching data file.
LABEL_SUFFIX = ".upload-label"

_BATCH_ROWS = 4096
_BATCH_BYTES = 16 << 20


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop URI to an Arrow filesystem and path."""
    scheme, authority, path = re.fullmatch(
        r"(\w+):(?://([^/]*))?(.*)", location, re.DOTALL
    ).groups("")
    scheme = "s3" if scheme in ("s3a", "s3n") else scheme
    return fs.FileSystem.from_uri(f"{scheme}://{authority}{quote(path)}")


class Folder:
    """A folder on any Arrow-supported filesystem, identified by a fully qualified Hadoop URI."""

    def __init__(self, location: str):
        self.filesystem, root = resolve_filesystem(location)
        self.root = root.rstrip("/") + "/"

    def expand(self, folder: FileEntry) -> Iterator[FileEntry]:
        """List a folder, descending while the only entry is a subfolder.

        Listing the remaining subfolders and reading label sidecars is left to other tasks.
        """
        infos = self.filesystem.get_file_info(
            fs.FileSelector((self.root + folder["path"]).rstrip("/"))
        )
        while len(infos) == 1 and infos[0].type == fs.FileType.Directory:
            infos = self.filesystem.get_file_info(fs.FileSelector(infos[0].path))
        label_paths = {
            info.path
            for info in infos
            if info.is_file and info.path.endswith(LABEL_SUFFIX)
        }
        for info in infos:
            path = info.path.removeprefix(self.root)
            label_path = info.path + LABEL_SUFFIX
            if info.type == fs.FileType.Directory:
                yield {"path": path, "is_folder": True, "has_label": False}
            elif info.is_file and info.path not in label_paths:
                yield _file_metadata(info) | {
                    "path": path,
                    "is_folder": False,
                    "has_label": label_path in label_paths,
                }

    def read_label(self, file: FileEntry) -> Iterator[FileEntry]:
        """Add the upload ID and object key from the file's label sidecar to its entry."""
        yield file | json.loads(self._content(self.root + file["path"] + LABEL_SUFFIX))

    def look_again(self, file: FileEntry) -> Iterator[FileEntry]:
        """Refresh a file's size and modification time. A missing file gets a size of 0."""
        info = self.filesystem.get_file_info(self.root + file["path"])
        yield file | (_file_metadata(info) if info.is_file else {"size_bytes": 0})

    def inspect(self, block: FileEntry) -> Iterator[FileEntry]:
        """Summarize the quote state transitions in a byte range."""
        with self._open_unchanged(block) as file:
            yield block | summarize_range(file, block["start"], block["stop"])

    def read(self, block: FileEntry) -> Iterator[FileEntry]:
        """Read a whole file, or a block of its records with the header prepended.

        A whole-file read returns the current content, or no body if the file has been deleted.
        """
        if block["stop"] - block["start"] < block["size_bytes"]:
            with self._open_unchanged(block) as file:
                yield block | {
                    "body": read_range_with_header(file, block["start"], block["stop"])
                }
            return
        try:
            yield block | {"body": self._content(self.root + block["path"])}
        except FileNotFoundError:
            yield block

    def write(self, file: FileEntry) -> Iterator[FileEntry]:
        """Write a file and its label sidecar, if any."""
        target_path = self.root + file["path"]
        self.filesystem.create_dir(target_path.rpartition("/")[0])
        if file["label"]:
            self._write_whole(target_path + LABEL_SUFFIX, file["label"].encode())
        self._write_whole(target_path, file["body"])
        yield {"path": file["path"]}

    def _write_whole(self, target_path: str, content: bytes) -> None:
        """Write to a temporary file and rename it once complete, so task retries are safe."""
        temp_path = f"{target_path.rpartition('/')[0]}/{uuid.uuid4().hex}.unfinished"
        with self.filesystem.open_output_stream(temp_path, compression=None) as stream:
            stream.write(content)
        self.filesystem.move(temp_path, target_path)

    def _content(self, path: str) -> bytes:
        with self.filesystem.open_input_file(path) as file:
            return file.read()

    def _open_unchanged(self, block: FileEntry) -> pa.NativeFile:
        (refreshed_block,) = self.look_again(block)
        if refreshed_block != block:
            raise OSError(
                f"{block['object_key']} was written again or deleted while it was being read in blocks"
            )
        return self.filesystem.open_input_file(self.root + block["path"])


def _file_metadata(info: fs.FileInfo) -> FileEntry:
    return {
        "size_bytes": info.size,
        "uploaded_at": info.mtime.astimezone(UTC).replace(tzinfo=None),
    }


def folder_task(
    location: str,
    method: Callable[..., Iterator[FileEntry]],
    schema: pa.Schema,
    **options: Any,
) -> Callable:
    """Build a ``mapInArrow`` function that calls a :class:`Folder` method per row and yields size-limited batches."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        folder = Folder(location)
        rows = (row for batch in batches for row in batch.to_pylist())
        results = (result for row in rows for result in method(folder, row, **options))
        buffer, n_bytes = [], 0
        for result in results:
            buffer.append(result)
            n_bytes += len(result.get("body", b""))
            if len(buffer) >= _BATCH_ROWS or n_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, n_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, schema)

    return process_partition
