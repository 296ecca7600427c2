"""Files that tasks write and read themselves, in the folder all executors share."""

from __future__ import annotations

import uuid

import pyarrow.fs
from pyspark.sql import SparkSession

from metacohort.session import checkpoint_dir


def new_folder(spark: SparkSession, job: str) -> str:
    """Full address of a new folder for one run of a job, under the shared checkpoint folder."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{checkpoint_dir(spark)}/{job}-{uuid.uuid4().hex}")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(path)
    address = files.makeQualified(path).toString()
    return address.replace("file:/", "file:///", 1) if not address.startswith("file://") else address


def new_file(folder: str, suffix: str) -> str:
    """A name no other task attempt uses. Only files that a finished task reports are ever read."""
    return f"{folder}/{uuid.uuid4().hex}{suffix}"


def write(address: str):
    files, path = pyarrow.fs.FileSystem.from_uri(address)
    return files.open_output_stream(path, compression=None)


def read(address: str):
    files, path = pyarrow.fs.FileSystem.from_uri(address)
    return files.open_input_file(path)
