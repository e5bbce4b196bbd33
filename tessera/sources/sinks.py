"""Sinks: result tables for people and an idempotent current-predictions table.

``merge_latest_predictions`` keeps one row per (job, classifier, image): the latest scored
row. The table is partitioned into hash buckets of that key; a merge reads only the buckets
its input touches and rewrites exactly those (dynamic partition overwrite). Latest-wins is
order-independent, so replaying the same input, or splitting it differently, yields the
same table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.cleaning import latest_predictions
from tessera.operators.metrics import PREDICTION_COLUMNS, accuracy, round_significant
from tessera.session import scratch_path
from tessera.sources.tables import read_table

CURRENT_COLUMNS = ["job_id", "classifier", "image_id", "prediction_id", "actual", "predicted", "score",
                   "scored_at"]
DEFAULT_BUCKETS = 64

RESULT_SCHEMA = T.StructType([
    T.StructField("job_id", T.LongType()),
    T.StructField("classifier", T.StringType()),
    T.StructField("n", T.LongType()),
    T.StructField("correct", T.LongType()),
    T.StructField("accuracy", T.DoubleType()),
])


def result_table(latest: DataFrame) -> DataFrame:
    """Per job and classifier: n, correct and accuracy to three significant digits."""
    acc = accuracy(latest)
    return acc.select("job_id", "classifier", "n", "correct", round_significant("accuracy", 3).alias("accuracy"))


def write_result_table(table: DataFrame, path: str) -> None:
    """Write a CSV folder with a header row, replacing any earlier output at ``path``."""
    table.coalesce(1).write.mode("overwrite").option("header", True).csv(path)


def read_result_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("header", True).schema(RESULT_SCHEMA).csv(path)


def run_write_result_table(spark: SparkSession, folder: str) -> DataFrame:
    latest = latest_predictions(read_table(spark, folder, "predictions", PREDICTION_COLUMNS))
    path = scratch_path(spark, "result-table")
    write_result_table(result_table(latest), path)
    return read_result_table(spark, path)


WRITE_RESULT_TABLE_SQL = """
WITH latest AS (
  SELECT * FROM (
    SELECT job_id, lower(regexp_replace(classifier, '^\\s+|\\s+$', '', 'g')) AS classifier, image_id,
           actual, predicted,
           row_number() OVER (PARTITION BY job_id, lower(regexp_replace(classifier, '^\\s+|\\s+$', '', 'g')), image_id
                              ORDER BY scored_at DESC, prediction_id DESC) AS rn
    FROM predictions) WHERE rn = 1
), acc AS (
  SELECT job_id, classifier, count(*) AS n,
         sum(CASE WHEN predicted IS NOT NULL AND predicted = actual THEN 1 ELSE 0 END)::BIGINT AS correct
  FROM latest GROUP BY job_id, classifier
)
SELECT job_id, classifier, n, correct,
       CASE WHEN correct = 0 THEN 0.0 ELSE
         round((correct / n) * pow(10, 2 - floor(log10(correct / n)))) / pow(10, 2 - floor(log10(correct / n)))
       END AS accuracy
FROM acc
"""


def bucket_of(cols: list[str], buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(buckets)).cast("int")


def merge_latest_predictions(spark: SparkSession, updates: DataFrame, table_path: str,
                             buckets: int = DEFAULT_BUCKETS) -> None:
    """Merge raw prediction rows into the current table at ``table_path``."""
    incoming = latest_predictions(updates).withColumn("bucket", bucket_of(["job_id", "classifier", "image_id"],
                                                                          buckets))
    exists = _table_exists(spark, table_path)
    if exists:
        touched = [r["bucket"] for r in incoming.select("bucket").distinct().collect()]
        current = spark.read.parquet(table_path).where(F.col("bucket").isin(touched))
        merged_raw = current.select(*CURRENT_COLUMNS, "bucket").unionByName(incoming.select(*CURRENT_COLUMNS, "bucket"))
        merged = latest_of_current(merged_raw)
    else:
        merged = incoming
    (merged.select(*CURRENT_COLUMNS, "bucket")
     .repartition("bucket")
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket")
     .parquet(table_path))


def latest_of_current(rows: DataFrame) -> DataFrame:
    """Latest row per key among rows already in current-table form."""
    payload = F.struct("scored_at", "prediction_id", "actual", "predicted", "score")
    best = rows.groupBy("job_id", "classifier", "image_id", "bucket").agg(F.max(payload).alias("p"))
    return best.select("job_id", "classifier", "image_id", "bucket",
                       F.col("p.prediction_id").alias("prediction_id"), F.col("p.actual").alias("actual"),
                       F.col("p.predicted").alias("predicted"), F.col("p.score").alias("score"),
                       F.col("p.scored_at").alias("scored_at"))


def _table_exists(spark: SparkSession, path: str) -> bool:
    """True once a committed bucket partition exists under ``path``."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(os.path.join(path, "bucket=*"))
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(pattern)
    return found is not None and len(found) > 0


def read_current_predictions(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).select(*CURRENT_COLUMNS)


def run_upsert_latest_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the whole log into a new current table, then merge it again (a no-op by design)."""
    log = read_table(spark, folder, "predictions", PREDICTION_COLUMNS)
    path = scratch_path(spark, "current-predictions")
    merge_latest_predictions(spark, log, path)
    merge_latest_predictions(spark, log, path)
    return read_current_predictions(spark, path)


UPSERT_LATEST_PREDICTIONS_SQL = """
SELECT job_id, classifier, image_id, prediction_id, actual, predicted, score, scored_at FROM (
  SELECT job_id, lower(regexp_replace(classifier, '^\\s+|\\s+$', '', 'g')) AS classifier, image_id,
         prediction_id, actual, predicted, score, scored_at,
         row_number() OVER (PARTITION BY job_id, lower(regexp_replace(classifier, '^\\s+|\\s+$', '', 'g')), image_id
                            ORDER BY scored_at DESC, prediction_id DESC) AS rn
  FROM predictions) WHERE rn = 1
"""
