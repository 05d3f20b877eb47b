"""Executor-side file I/O on any file system that PyArrow supports."""

from __future__ import annotations

import posixpath
import re
import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from moodtape.session import resolve_hadoop_path


class Folder:
    """A serializable directory handle for tasks. Its path resolves as it does in Spark readers."""

    def __init__(self, spark: SparkSession, path: str):
        hadoop_path, file_system = resolve_hadoop_path(spark, path)
        uri = file_system.makeQualified(hadoop_path).toUri().toASCIIString()
        self._uri = re.sub(r"^s3[an]:", "s3:", uri)

    def write(self, relative_path: str, content: bytes) -> None:
        """Write a file atomically, so a failed task leaves no partial file at the target path."""
        file_system, path = self._locate(relative_path)
        parent = posixpath.dirname(path)
        temp_path = f"{parent}/.{uuid.uuid4().hex}.part"
        file_system.create_dir(parent)
        with file_system.open_output_stream(temp_path, compression=None) as stream:
            stream.write(content)
        file_system.move(temp_path, path)

    def open(self, relative_path: str) -> pa.NativeFile:
        """Open a file as a binary input stream."""
        file_system, path = self._locate(relative_path)
        return file_system.open_input_stream(path, compression=None)

    def _locate(self, relative_path: str) -> tuple[fs.FileSystem, str]:
        file_system, root = fs.FileSystem.from_uri(self._uri)
        return file_system, f"{root}/{relative_path}"
