"""Intermediate tables and binary files in the cluster's shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import BinaryIO

from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyops.session import run_dir


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder once and read it back.

    Later steps start from the files, so an executor that is lost costs them
    nothing that was finished before.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Bytes of files that one task reads by ranges.
TASK_BYTES = 8 << 20


def deal_by_bytes(ranges: DataFrame, size: Column, *by: str) -> DataFrame:
    """Deal small rows that stand for ranges of files out among tasks by the bytes to read, not by their own size."""
    total = ranges.agg(F.sum(size)).first()[0] or 0
    return ranges.repartition(max(1, -(-total // TASK_BYTES)), *by)


def with_row_keys(stored: DataFrame) -> DataFrame:
    """Each row of a table as read from Parquet files (``row``) with a whole number that tells it from others (``row_key``).

    The number is a 64-bit hash of the row's file and its place in it, so it is
    the same at every read.
    """
    place = stored.metadataColumn("_metadata")
    return stored.select(F.xxhash64(place["file_path"], place["row_index"]).alias("row_key"),
                         F.struct(*(stored[f"`{c}`"] for c in stored.columns)).alias("row"))


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The Arrow file system of a folder (local, HDFS or an object store) and the path in it."""
    return fs.FileSystem.from_uri(uri)


def write_file(uri: str, write: Callable[[BinaryIO], None]) -> None:
    """Write a file under a name of its own and rename it when it is whole.

    Attempts of the same task never mix, and a repeated attempt replaces the
    file by an equal one.
    """
    system, path = file_system(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    partial = f"{path}.{uuid.uuid4().hex}"
    with system.open_output_stream(partial) as out:
        write(out)
    system.move(partial, path)
