"""List and decompress delivered files inside Spark tasks.

Spark cannot read ZIP archives or Windows-1252 text, and its file sources skip empty files, which
here are failed downloads that must be reported. This module covers only those gaps: it streams
each file into small blocks of lines. Fields are parsed and validated in the JVM.
"""

import io
import re
import sys
import zipfile
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice
from typing import Any, BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BLOCK_BYTES = 16 * 1024
_ROWS_PER_BATCH = 512

Record = dict[str, Any]


@dataclass(frozen=True)
class ArchiveFormat:
    """A roll file's encoding and compression: ZIP if `member` names an entry, otherwise zstd."""

    encoding: str
    member: str | None = None

    def __post_init__(self) -> None:
        # Fail fast: inside tasks, an invalid encoding would be reported as an error in every archive.
        try:
            line_end = "\n".encode(self.encoding)
        except LookupError:
            line_end = None
        if line_end != b"\n":
            raise ValueError(f"{self.encoding!r} is not an ASCII-compatible encoding")

    @property
    def suffix(self) -> str:
        """The file extension for this format."""
        return ".zst" if self.member is None else ".zip"


# The publisher's archive format, and the format used to restage individual rolls.
ZIPPED = ArchiveFormat("windows-1252", member="roll.txt")
ZSTD = ArchiveFormat("utf-8")


class StorageError(Exception):
    """A storage I/O failure. It does not imply a corrupt file, so the task fails and is retried."""


class _StoredFile(io.RawIOBase):
    """A file wrapper that raises read errors as `StorageError`, distinct from codec errors."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        return self._file.seek(offset, whence)

    def readinto(self, buffer: memoryview) -> int:
        try:
            return self._file.readinto(buffer)
        except OSError as error:
            raise StorageError(str(error)) from error


def resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a Spark-style URI."""
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def list_files(folders_df: DataFrame, suffix: str) -> DataFrame:
    """Return one row per file ending in `suffix` in each `folder_uri`, including empty files.

    Each row has the remaining input columns, the `file_name`, `uri` and `size`, and a `stamp`
    that changes when the file is redelivered.
    """

    def list_folder(folder: Record) -> Iterator[Record]:
        file_system, path = resolve_file_system(folder["folder_uri"])
        for info in file_system.get_file_info(fs.FileSelector(path)):
            name = info.base_name
            if (
                info.is_file
                and name.endswith(suffix)
                and not name.startswith((".", "_"))
            ):
                yield {
                    "file_name": name,
                    "uri": f"{folder['folder_uri']}/{quote(name)}",
                    "size": info.size,
                    "stamp": f"{info.size}@{info.mtime_ns}",
                }

    added_ddl = "file_name string, uri string, size long, stamp string"
    return _flat_map(folders_df, list_folder, {"folder_uri"}, added_ddl)


def read_text_blocks(
    files_df: DataFrame, archive_format: ArchiveFormat, skip_bad_lines: bool = False
) -> DataFrame:
    """Decompress files, given by `uri` or as binary `content`, into blocks of complete lines.

    Each block has the remaining input columns, the file's `header`, the `text` with LF line endings
    and its `first_line` number. Each file ends with one row without text, whose `problem` holds the
    error if the file could not be fully read. An undecodable line is such an error unless
    `skip_bad_lines` is set. Memory use is independent of file size.
    """

    def read_blocks(file: Record) -> Iterator[Record]:
        header = error_message = None
        with _open_file(file) as raw_file:
            try:
                stream = _open_decompressed(
                    io.BufferedReader(_StoredFile(raw_file), 1 << 20), archive_format
                )
                header, line_no = _read_header(stream, archive_format.encoding)
                while block := stream.read(_BLOCK_BYTES) + stream.readline():
                    text = _decode_block(
                        block.replace(b"\r\n", b"\n"),
                        archive_format.encoding,
                        skip_bad_lines,
                    )
                    yield {"header": header, "first_line": line_no, "text": text}
                    line_no += block.count(b"\n")
            except (StorageError, MemoryError):
                raise
            except KeyError:
                error_message = f"no member {archive_format.member}"
            except UnicodeDecodeError:
                error_message = f"not {archive_format.encoding} text"
            except Exception as error:
                # Corrupt archives raise many unrelated exception types, depending on the codec.
                error_message = f"cannot be unpacked: {error}"
        yield {"header": header, "problem": error_message}

    added_ddl = "header string, first_line long, text string, problem string"
    return _flat_map(files_df, read_blocks, {"uri", "content"}, added_ddl)


def _open_file(file: Record) -> pa.NativeFile:
    if "content" in file:
        return pa.BufferReader(file["content"])
    file_system, path = resolve_file_system(file["uri"])
    return file_system.open_input_file(path)


def _open_decompressed(compressed: BinaryIO, archive_format: ArchiveFormat) -> BinaryIO:
    if archive_format.member is None:
        return io.BufferedReader(
            pa.CompressedInputStream(pa.PythonFile(compressed, "r"), "zstd")
        )
    return zipfile.ZipFile(compressed).open(archive_format.member)


def _decode_block(block: bytes, encoding: str, skip_bad_lines: bool) -> str:
    """Decode a block. Skipped lines are left empty to preserve line numbers."""
    try:
        return block.decode(encoding)
    except UnicodeDecodeError:
        if not skip_bad_lines:
            raise
    escaped_lines = block.decode(encoding, "surrogateescape").split("\n")
    return "\n".join(
        "" if re.search(r"[\udc80-\udcff]", line) else line for line in escaped_lines
    )


def _read_header(stream: BinaryIO, encoding: str) -> tuple[str, int]:
    """Return the first non-empty line and the number of the line after it."""
    for line_no, line in enumerate(iter(stream.readline, b""), start=2):
        if header := line.removesuffix(b"\n").removesuffix(b"\r"):
            return header.decode(encoding).removeprefix("\N{BYTE ORDER MARK}"), line_no
    return "", 1


def _flat_map(
    df: DataFrame,
    func: Callable[[Record], Iterator[Record]],
    drop_cols: set[str],
    added_ddl: str,
) -> DataFrame:
    """Expand each row into the records `func` yields, keeping input columns not in `drop_cols`."""
    passthrough_fields = [field for field in df.schema if field.name not in drop_cols]
    schema = StructType(
        [*passthrough_fields, *StructType.fromDDL(added_ddl)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            row | output
            for batch in batches
            for row in batch.to_pylist()
            for output in func(row)
        )
        while chunk := list(islice(records, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    return df.mapInArrow(map_batches, schema)
