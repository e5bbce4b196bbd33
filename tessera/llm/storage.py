"""Reading corpus tables and storing intermediate ones."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import scratch_path, ship_package

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
LEAST_SPLITS = "spark.sql.files.minPartitionNum"


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``<folder>/<name>.parquet``, read by Spark from any store."""
    ship_package(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@contextmanager
def shuffle_files_freed(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of each write inside as soon as it has ended."""
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared scratch folder and read back.

    Later jobs start from the files: a lost executor costs them nothing, and the shuffle
    files behind ``df`` are freed.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    with shuffle_files_freed(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(rows: DataFrame) -> tuple[DataFrame, str]:
    """``rows`` with a number of its own for each, and the name of its column, which no other column has.

    ``rows`` are to be read from files. How files are cut into tasks is pinned for the session where it
    would follow from the executors at hand, so rows have the same numbers whenever they are read again,
    though executors come and go.
    """
    spark, name = rows.sparkSession, "_row"
    if spark.conf.get(LEAST_SPLITS, None) is None:
        spark.conf.set(LEAST_SPLITS, str(max(1, spark.sparkContext.defaultParallelism)))
    while name in rows.columns:
        name = "_" + name
    return rows.withColumn(name, F.monotonically_increasing_id()), name


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions, which its user sets by the data's size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
