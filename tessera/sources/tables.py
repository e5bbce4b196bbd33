"""Readers for the parquet tables the jobs consume.

Every reader selects only the columns a job needs, so the parquet scan prunes the rest
(``ReadSchema`` in the plan), and filters written after it are pushed into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tessera.session import ship_package

TABLES = (
    "image_lines",
    "image_vectors",
    "measurement_lines",
    "kernel_samples",
    "experiment_jobs",
    "predictions",
    "cluster_assignments",
)


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str,
               columns: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """Read table ``name`` from ``folder`` (``<folder>/<name>.parquet``)."""
    ship_package(spark)
    df = spark.read.parquet(table_path(folder, name))
    if columns:
        df = df.select(*columns)
    return df
