"""Files in a folder that all executors share, named by URI.

Spark has no writer for raw binary files, so tasks open them through Arrow's
file systems: a mounted folder, HDFS or an object store. Every attempt of a
task writes a file of its own name and reports it in its rows; files of lost
attempts are never listed and so never read.
"""

from __future__ import annotations

import shutil
import tempfile
import uuid

import numpy as np
import pyarrow as pa
from pyarrow import fs

COPY_BYTES = 1 << 20


def new_file(folder: str, name: str) -> str:
    """A URI for one attempt's file; its folder exists afterwards."""
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    return f"{folder.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def open_output(uri: str) -> pa.NativeFile:
    system, path = fs.FileSystem.from_uri(uri)
    return system.open_output_stream(path, compression=None)


def open_input(uri: str) -> pa.NativeFile:
    system, path = fs.FileSystem.from_uri(uri)
    return system.open_input_stream(path, compression=None)


def mapped(uri: str) -> np.ndarray:
    """The file's bytes, memory-mapped. A file of a store without local paths
    is first copied to an unnamed temporary file, which goes with the mapping."""
    system, path = fs.FileSystem.from_uri(uri)
    if isinstance(system, fs.LocalFileSystem):
        return np.memmap(path, np.uint8, "r")
    with tempfile.TemporaryFile() as copy:
        with system.open_input_stream(path, compression=None) as source:
            shutil.copyfileobj(source, copy, COPY_BYTES)
        return np.memmap(copy, np.uint8, "r")
