"""Session helpers: building a session, cutting lineage and picking scratch folders.

Library code never hard-codes a data folder. Iterative jobs (k-means rounds, streaming
merges) cut their lineage through ``spark.checkpoint.dir``, which a cluster points at a
shared file system; only local sessions without one fall back to a private temp folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "tessera",
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Create (or reuse) a session with settings the library relies on.

    Session time zone is pinned to UTC, AQE is on (coalescing small shuffle partitions and
    splitting skewed join partitions at run time), Arrow is enabled for the pandas and Arrow
    batch paths, and the web UI is off.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark, checkpoint_dir)
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers.

    Functions run on pandas and Arrow batches are pickled by reference to their module, so a
    worker must be able to import the package. It is sent as an archive, as ``--py-files``
    would send it, once for each Spark context.
    """
    sc = spark.sparkContext
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = f"{os.path.basename(package_dir)}.zip"
    if any(path.endswith(f"/{archive}") for path in sc.listFiles):
        return
    target = os.path.join(tempfile.mkdtemp(prefix="tessera-package-"), archive)
    with zipfile.ZipFile(target, "w") as out:
        for folder, _, names in os.walk(package_dir):
            for name in names:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    out.write(path, os.path.relpath(path, os.path.dirname(package_dir)))
    sc.addPyFile(target)


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    directory = spark.sparkContext.getCheckpointDir()
    if directory:
        return directory
    return spark.conf.get("spark.checkpoint.dir", None) or None


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str | None:
    """Return the session's checkpoint folder, setting one only where none is configured.

    A cluster names a shared folder in ``spark.checkpoint.dir``; that setting always wins.
    A local session without one gets a fresh private folder so tests can checkpoint.
    """
    directory = _configured_checkpoint_dir(spark)
    if directory:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(directory)
        return directory
    if fallback:
        spark.sparkContext.setCheckpointDir(fallback)
        return fallback
    if _is_local(spark):
        directory = tempfile.mkdtemp(prefix="tessera-ckpt-")
        spark.sparkContext.setCheckpointDir(directory)
        return directory
    return None


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder so later stages do not replay its plan.

    Uses a reliable checkpoint (files survive executor loss). Without any checkpoint folder
    on a cluster the frame is persisted to memory and disk instead, which keeps results right
    but recomputes lost blocks from lineage.
    """
    spark = df.sparkSession
    if ensure_checkpoint_dir(spark):
        return df.checkpoint(eager=True)
    persisted = df.persist(StorageLevel.MEMORY_AND_DISK)
    persisted.count()
    return persisted


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for job outputs that the caller did not name.

    It lies under the checkpoint folder, which a cluster keeps on shared storage.
    """
    base = ensure_checkpoint_dir(spark)
    if base is None:
        raise ValueError("no spark.checkpoint.dir is configured; pass an output folder")
    return f"{base.rstrip('/')}/outputs/{name}-{uuid.uuid4().hex[:12]}"


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as parquet at ``path`` and return the table read back.

    Cuts lineage like a checkpoint, and the plan's size estimate restarts from the files,
    so loops whose rounds join their own previous output keep small plans and estimates.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this job wrote itself (on whatever file system holds it)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def spread_groups(df: DataFrame, *cols: str) -> DataFrame:
    """Hash-partition ``df`` by ``cols`` over the session's shuffle partitions.

    Used before grouped pandas functions whose cost grows faster than their input bytes
    (per-lot trees, per-pair solvers, eigen-decompositions): an explicit partition count is
    not coalesced by adaptive execution, so small but costly groups stay on many tasks. The
    following ``groupBy`` on the same columns reuses this partitioning without a shuffle.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(parts, *cols)
