"""Working files of the corpus operators, in the folder all executors share.

Operators that write their own file formats do so below the session's
``spark.checkpoint.dir`` (see :mod:`lakeshore.session`), through Arrow's file
systems, so local mounts, HDFS and object stores all serve. Tasks may be run
again after an executor is lost: every attempt writes files of its own name,
and only the names that the finished task returned are ever read.
"""

from __future__ import annotations

import contextlib
import os
import tempfile
import uuid
from collections.abc import Iterator

import numpy as np
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession

from lakeshore.session import fresh_dir


def shared_folder(spark: SparkSession, label: str) -> str:
    """A new folder name below the shared checkpoint folder, as a URI."""
    path = fresh_dir(spark, label)
    if path.startswith("file:/") and not path.startswith("file://"):
        return "file://" + path[len("file:"):]
    return path if ":" in path.split("/")[0] else "file://" + path


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared folder as Parquet and read again.

    Cuts lineage in a way that survives the loss of executors.
    """
    path = shared_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_file(folder: str, suffix: str) -> str:
    """A file name in ``folder`` that no other task attempt uses."""
    return f"{folder}/{uuid.uuid4().hex}{suffix}"


def open_output(uri: str):
    """A writable binary stream on ``uri``; its folder is created if need be."""
    system, path = pafs.FileSystem.from_uri(uri)
    system.create_dir(path.rsplit("/", 1)[0], recursive=True)
    return system.open_output_stream(path, compression=None, buffer_size=1 << 20)


def open_input(uri: str):
    """A seekable binary file on ``uri``."""
    system, path = pafs.FileSystem.from_uri(uri)
    return system.open_input_file(path)


@contextlib.contextmanager
def mapped(uri: str, dtype) -> Iterator[np.ndarray]:
    """The array in file ``uri``, memory-mapped.

    A mounted folder is mapped in place. From other stores the file is first
    copied to the task's own temporary folder, and the copy removed after use.
    """
    system, path = pafs.FileSystem.from_uri(uri)
    if system.get_file_info(path).size == 0:
        yield np.empty(0, dtype)
    elif isinstance(system, pafs.LocalFileSystem):
        yield np.memmap(path, dtype, mode="r")
    else:
        with tempfile.TemporaryDirectory() as own:
            copy = os.path.join(own, "array")
            pafs.copy_files(path, copy, source_filesystem=system, destination_filesystem=pafs.LocalFileSystem())
            yield np.memmap(copy, dtype, mode="r")
