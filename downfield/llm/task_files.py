"""Binary files written by tasks to shared storage, and the manifest that names them.

Each task attempt writes a file of its own. The manifest is an ordinary table
written by Spark, whose commit keeps the rows of one successful attempt per
task, so a lost executor or a repeated task leaves at most an unnamed file.
"""

from __future__ import annotations

import uuid

import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def new_task_file(folder: str, suffix: str):
    """The number of this task, a new path below ``folder``, and a stream to it."""
    part = TaskContext.get().partitionId()
    path = f"{folder}/data/part-{part:06d}-{uuid.uuid4().hex}.{suffix}"
    system, place = pafs.FileSystem.from_uri(path)
    system.create_dir(place.rpartition("/")[0])
    return part, path, system.open_output_stream(place, compression=None)


def open_file(path: str):
    """A seekable stream of the file at a local path or a URI."""
    system, place = pafs.FileSystem.from_uri(path)
    return system.open_input_file(place)


def write_manifest(files: DataFrame, folder: str) -> DataFrame:
    """Run the writing tasks and return the table of the files they name."""
    files.write.parquet(f"{folder}/manifest")
    return files.sparkSession.read.schema(files.schema).parquet(f"{folder}/manifest")


def with_running_total(manifest: DataFrame, order: str, count: str, name: str) -> DataFrame:
    """Add the sum of ``count`` over the files before each one (a row per file, so few)."""
    before = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return manifest.withColumn(name, F.coalesce(F.sum(count).over(before), F.lit(0)))


def one_task_each(manifest: DataFrame) -> DataFrame:
    """Spread the rows of a manifest so that its files are read side by side."""
    return manifest.repartition(max(manifest.count(), 1))
