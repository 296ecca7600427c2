"""Text files with names of their own, written by the tasks that hold their lines.

Spark's writers name files after tasks. Here each task writes its files under another name and gives them
their final one when they are whole, so the driver renames nothing and a repeated task replaces its own files.
"""

from __future__ import annotations

import gzip
import posixpath
import uuid
from collections.abc import Iterator

import pandas as pd
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession

from metacohort.session import cut_lineage


def full_address(spark: SparkSession, path: str) -> str:
    """``path`` with its file system, as tasks need it."""
    named = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    address = named.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(named).toString()
    return "file://" + address.removeprefix("file:") if address.startswith("file:/") and not address.startswith("file://") else address


class _File:
    """One file in the making."""

    def __init__(self, folder: str, name: str, first_line: str | None):
        self.files, root = pyarrow.fs.FileSystem.from_uri(folder)
        self.name, self.target, self.lines = name, f"{root}/{name}", 0
        self.files.create_dir(posixpath.dirname(self.target), recursive=True)
        # A leading underscore hides a file from Spark's readers.
        self.draft = f"{posixpath.dirname(self.target)}/_{uuid.uuid4().hex}"
        self.raw = self.files.open_output_stream(self.draft, compression=None)
        # Level 1 takes a fifth of level 6's time for FASTQ, for files a tenth larger.
        self.out = gzip.GzipFile(fileobj=self.raw, mode="wb", compresslevel=1, mtime=0) if name.endswith(".gz") else self.raw
        if first_line is not None:
            self.out.write(first_line.encode() + b"\n")

    def add(self, values: pd.Series) -> None:
        self.out.write(("\n".join(values) + "\n").encode())
        self.lines += len(values)

    def close(self) -> None:
        self.out.close()
        if self.out is not self.raw:
            self.raw.close()
        self.files.move(self.draft, self.target)


def write_text_files(rows: DataFrame, path: str, first_line: str | None = None) -> DataFrame:
    """Write the lines in ``value`` to ``<path>/<file>``; names ending in ``.gz`` are compressed.

    Each ``file``'s rows must lie together in one partition, in the order of the lines. What ``path`` held before is
    replaced. Returns ``file`` and ``lines`` of every file.
    """
    spark = rows.sparkSession
    # Without rows, a partitioned write leaves an empty folder.
    spark.createDataFrame([], "value string, part string").write.mode("overwrite").partitionBy("part").text(path)
    folder = full_address(spark, path)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        file, done = None, []
        for batch in batches:
            for name, part in batch.groupby("file", sort=False):
                if file is None or file.name != name:
                    if file:
                        file.close()
                        done.append((file.name, file.lines))
                    file = _File(folder, name, first_line)
                file.add(part["value"])
        if file:
            file.close()
            done.append((file.name, file.lines))
        yield pd.DataFrame(done, columns=["file", "lines"]).astype({"lines": "int64"})

    return cut_lineage(rows.select("file", "value").mapInPandas(write, "file string, lines long"))
