"""Filesystem helpers for data with no Spark writer: workbooks, extracted files, commit records."""

import os
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, suppress
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

# Placeholder that Spark uses in folder names for an empty partition value.
EMPTY_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Suffix of a fully written file that is still in a staging folder.
STAGED_SUFFIX = ".staged"

_TEMP_PREFIX = ".draft-"


def qualify_path(spark: SparkSession, path: str | os.PathLike) -> str:
    """Return a fully qualified URI that Spark and Arrow resolve identically on any node."""
    path = os.fspath(path).rstrip("/")
    if path.startswith("file:"):
        return "file:/" + path.removeprefix("file:").lstrip("/")
    if "://" in path:
        return path
    default_fs = spark.sql("SET fs.defaultFS").first().value
    if default_fs.startswith("file:"):
        return "file:" + os.path.abspath(path)
    if not path.startswith("/"):
        raise ValueError(f"give an absolute path or a URI instead of {path!r}")
    return default_fs.rstrip("/") + path


def safe_join(folder: str, name: str) -> str:
    """Join an untrusted ``name`` to ``folder``, rejecting path traversal."""
    if ".." in name.split("/"):
        raise ValueError(f"the path {name!r} leaves its folder")
    return f"{folder}/{name}"


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified URI to its filesystem and the path within it."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    scheme, _, rest = uri.partition("://")
    authority, _, path = rest.partition("/")
    filesystem, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}"
    )
    return filesystem, f"{root.rstrip('/')}/{path}"


def list_entries(folder: str) -> list[fs.FileInfo]:
    """List the files and subfolders in ``folder``, or return an empty list if it does not exist."""
    filesystem, path = locate(folder)
    return filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True))


def names(folder: str) -> Iterator[tuple[str, bool]]:
    """Yield ``(name, is_dir)`` for each entry in ``folder``, or nothing if it does not exist.

    Local paths are listed lazily. For other filesystems, Arrow only returns a full listing.
    """
    if not folder.startswith("file:"):
        yield from (
            (entry.base_name, not entry.is_file) for entry in list_entries(folder)
        )
        return
    with suppress(FileNotFoundError), os.scandir(locate(folder)[1]) as entries:
        yield from ((entry.name, entry.is_dir()) for entry in entries)


def sizes(folder: str, paths: Sequence[str]) -> list[int | None]:
    """Return the size of each path under ``folder``, with None for folders and missing files."""
    filesystem, root = locate(folder)
    return [
        entry.size
        for entry in filesystem.get_file_info([f"{root}/{path}" for path in paths])
    ]


def size(uri: str) -> int:
    filesystem, path = locate(uri)
    return filesystem.get_file_info(path).size


def is_file(uri: str) -> bool:
    filesystem, path = locate(uri)
    return filesystem.get_file_info(path).is_file


def move(source: str, target: str) -> None:
    """Move a file within one filesystem, overwriting ``target`` if it exists."""
    make_folder(target.rpartition("/")[0])
    filesystem, path = locate(source)
    filesystem.move(path, locate(target)[1])


def make_folder(folder: str) -> None:
    filesystem, path = locate(folder)
    filesystem.create_dir(path)


def open_file(uri: str) -> pa.NativeFile:
    filesystem, path = locate(uri)
    return filesystem.open_input_file(path)


@contextmanager
def create(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so the write is safe to retry."""
    filesystem, path = locate(uri)
    folder = path.rpartition("/")[0]
    filesystem.create_dir(folder)
    temp_path = f"{folder}/{_TEMP_PREFIX}{uuid4().hex}"
    stream = filesystem.open_output_stream(temp_path, compression=None)
    try:
        with stream:
            yield stream
    except BaseException:
        with suppress(OSError):
            filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, path)


@contextmanager
def staging_folder(parent: str) -> Iterator[str]:
    """Create a hidden staging folder and delete it, with any remaining files, on exit."""
    folder = f"{parent}/{_TEMP_PREFIX}{uuid4().hex}"
    filesystem, path = locate(folder)
    filesystem.create_dir(path)
    try:
        yield folder
    finally:
        with suppress(OSError):
            filesystem.delete_dir(path)
