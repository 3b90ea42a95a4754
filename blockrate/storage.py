"""File-system access for markers and file assembly, local or remote.

Paths may be plain local paths or URIs (``file:``, ``hdfs:``, ``s3:``...);
Arrow's file systems resolve them the same way on the driver and executors.
"""

from __future__ import annotations

import posixpath
import re
import uuid
from contextlib import contextmanager

from pyarrow import fs as pafs


def fs_for(path: str):
    """(file system, path inside it) for a local path or URI."""
    if path.startswith("file:"):
        return pafs.LocalFileSystem(), re.sub("^file:/+", "/", path)
    path = re.sub("^s3[an]://", "s3://", path)
    if "://" in path:
        return pafs.FileSystem.from_uri(path)
    return pafs.LocalFileSystem(), path


def qualified(spark, path: str) -> str:
    """``path`` as Spark resolves it, with the scheme of its file system."""
    jvm = spark.sparkContext._jvm
    place = jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.makeQualified(place).toString()


def is_folder(spark, path: str) -> bool:
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(place) and files.getFileStatus(place).isDirectory()


def write_marker(folder: str, name: str) -> None:
    """Create an empty marker file ``<folder>/<name>``."""
    fs, root = fs_for(folder)
    fs.create_dir(root, recursive=True)
    with fs.open_output_stream(posixpath.join(root, name)):
        pass


@contextmanager
def replacing(fs, path: str):
    """A stream for the new content of ``path``, which takes its place only when complete.

    The content is written beside the file and moved over it at the end.  A writer that
    stops midway leaves the earlier file as it was.
    """
    beside = f"{path}.{uuid.uuid4().hex}.part"
    try:
        with fs.open_output_stream(beside) as out:
            yield out
    except BaseException:
        fs.delete_file(beside)
        raise
    fs.move(beside, path)


def write_text(path: str, text: str) -> None:
    """Replace the small file ``path`` as a whole."""
    fs, inner = fs_for(path)
    fs.create_dir(posixpath.dirname(inner), recursive=True)
    with replacing(fs, inner) as out:
        out.write(text.encode())


def read_text(path: str) -> str | None:
    """The content of a small file, or None without one."""
    if not marker_exists(posixpath.dirname(path), posixpath.basename(path)):
        return None
    fs, inner = fs_for(path)
    with fs.open_input_stream(inner) as stream:
        return stream.read().decode()


def marker_exists(folder: str, name: str) -> bool:
    fs, root = fs_for(folder)
    return fs.get_file_info(posixpath.join(root, name)).type != pafs.FileType.NotFound
