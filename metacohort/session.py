"""Session helpers: scratch/output locations and lineage cuts.

Output and checkpoint data always live under the folder the cluster names in
``spark.checkpoint.dir``. Only when that setting is missing and the session runs in
local mode (tests, a laptop) do we create a private folder for it.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_CONF = "spark.metacohort.output.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    Spark's own RDD checkpoints go to a per-session child of it; this function returns the
    configured folder itself, which stays the same across sessions. Only a local session
    without the setting gets a private folder.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        # Spark reports this session's own folder inside the one that was set.
        return current.rstrip("/").rsplit("/", 1)[0]
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster job needs a shared folder for checkpoints"
        )
    path = tempfile.mkdtemp(prefix="metacohort-ckpt-")
    sc.setCheckpointDir(path)
    spark.conf.set("spark.checkpoint.dir", path)
    return path


def output_root(spark: SparkSession) -> str:
    """Folder for tables written by the jobs: ``spark.metacohort.output.dir`` or a child of the checkpoint folder."""
    root = spark.conf.get(OUTPUT_CONF, None)
    if root:
        return root.rstrip("/")
    return checkpoint_dir(spark) + "/metacohort-output"


def job_path(spark: SparkSession, job: str, source: str, *parts: str) -> str:
    """Stable output folder for one job over one input folder (re-runs overwrite the same place)."""
    digest = hashlib.sha1(source.encode()).hexdigest()[:12]
    return "/".join([output_root(spark), job, digest, *parts])


def write_partitioned(df: DataFrame, path: str, *partition_cols: str) -> DataFrame:
    """Write ``df`` as parquet partitioned by ``partition_cols`` and read it back with its own schema.

    Reading with the written schema keeps partition values as written (a run id that looks
    numeric stays text).
    """
    df.write.mode("overwrite").partitionBy(*partition_cols).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame, *cols: str) -> DataFrame:
    """Hash-partition a small input over all cores before a step that multiplies its rows.

    Adaptive execution sizes partitions by input bytes, so a 1 MB table of sequences would
    otherwise be expanded into millions of k-mers or codons by a single task. The count is the
    session's number of shuffle partitions or twice the cores, whichever is larger.
    """
    spark = df.sparkSession
    n = max(2 * spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")), 8)
    return df.repartition(n, *cols)


def ensure_parallel(table: DataFrame) -> DataFrame:
    """Re-spread a materialized table that reads back as fewer splits than the cluster has cores.

    Small files are packed into few read splits; before a step that multiplies rows (k-mers,
    codons) that would leave most cores idle. A large table already has enough splits and is
    returned unchanged, so no shuffle is added at scale. Call it on file-backed tables
    (e.g. the result of :func:`cut_lineage`), whose partition count is known without running
    a job.
    """
    cores = table.sparkSession.sparkContext.defaultParallelism
    if table.rdd.getNumPartitions() < cores:
        return table.repartition(2 * cores)
    return table


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write a DataFrame once as parquet in the shared checkpoint folder and read it back.

    The plan runs a single time (``DataFrame.checkpoint`` would run it twice unless persisted),
    the copy survives lost executors, and later stages start from a short plan with real
    statistics.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/metacohort-tables/{uuid.uuid4().hex}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
