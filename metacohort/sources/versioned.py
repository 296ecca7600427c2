"""Idempotent table commits without a table format.

A table is a folder of versions ``v=00000001``, ``v=00000002``, ... Each version is a complete
parquet copy written by Spark, and Spark's ``_SUCCESS`` marker makes it visible. Readers take
the highest committed version. Re-running a commit with the same explicit version number is a
no-op once that version is committed, which makes stream batches and job restarts safe.
Older versions are kept for readers still using them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def hadoop_path(spark: SparkSession, path: str):
    """``(FileSystem, Path, jvm)`` for a path on any Hadoop-compatible store."""
    return _fs(spark, path)


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    fs, p, jvm = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                out.append(int(name[2:]))
    return sorted(out)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={version:08d}"


def read_current(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    versions = committed_versions(spark, root)
    if not versions:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(version_path(root, versions[-1]))


def commit(spark: SparkSession, root: str, df: DataFrame, version: int | None = None) -> int:
    """Write ``df`` as a new version; an already committed explicit version is left as is."""
    versions = committed_versions(spark, root)
    if version is None:
        version = (versions[-1] + 1) if versions else 1
    elif version in versions:
        return version
    df.write.mode("overwrite").parquet(version_path(root, version))
    return version


def upsert(spark: SparkSession, root: str, updates: DataFrame,
           merge: Callable[[DataFrame | None, DataFrame], DataFrame], version: int | None = None) -> DataFrame:
    """Merge ``updates`` into the current version with ``merge`` and commit the result."""
    if version is not None and version in committed_versions(spark, root):
        return spark.read.parquet(version_path(root, version))
    current = read_current(spark, root, updates.schema)
    v = commit(spark, root, merge(current, updates), version)
    return spark.read.parquet(version_path(root, v))


def replace_by_key(key: list[str]) -> Callable[[DataFrame | None, DataFrame], DataFrame]:
    """Merge rule: rows of the update replace current rows with the same key."""
    def merge(current: DataFrame | None, updates: DataFrame) -> DataFrame:
        updates = updates.dropDuplicates(key)
        if current is None:
            return updates
        return current.join(updates.select(*key), key, "left_anti").unionByName(updates)
    return merge


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Digest of the inputs' sizes, file counts and modification times (metadata only)."""
    import hashlib

    parts = []
    for path in paths:
        fs, p, _ = _fs(spark, path)
        if not fs.exists(p):
            parts.append(f"{path}:missing")
            continue
        summary = fs.getContentSummary(p)
        parts.append(f"{path}:{summary.getLength()}:{summary.getFileCount()}:{fs.getFileStatus(p).getModificationTime()}")
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


def reuse_or_build(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Read the table at ``path`` if a completed write exists, else build, write and read it.

    ``path`` should identify the inputs (see :func:`input_fingerprint`), so a changed input
    leads to a new table rather than a stale one.
    """
    fs, p, jvm = _fs(spark, path)
    if not fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")):
        build().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
