"""Running daily accuracy per classifier over a stream of prediction log files.

Only the latest row per (job, classifier, image) counts, and a re-score may arrive days
later and move the row to another day. Each micro-batch therefore:

1. merges its rows into the bucketed current-predictions table (latest wins; only the
   buckets the batch touches are read and rewritten), then
2. recounts ``(classifier, day, n, correct)`` for exactly those buckets and overwrites their
   partitions of a per-bucket count table.

A key's old and new rows live in the same bucket, so a re-score is corrected in place.
Both steps are functions of the stored state plus the batch, so a replayed batch changes
nothing, and the streaming checkpoint resumes after the last committed batch. The result
is the per-bucket counts summed by classifier and day.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.cleaning import correct_flag, normalise_text, utc_date
from tessera.sources.sinks import DEFAULT_BUCKETS, bucket_of, merge_latest_predictions

PREDICTION_SCHEMA = T.StructType([
    T.StructField("prediction_id", T.LongType()), T.StructField("job_id", T.LongType()),
    T.StructField("classifier", T.StringType()), T.StructField("image_id", T.LongType()),
    T.StructField("actual", T.IntegerType()), T.StructField("predicted", T.IntegerType()),
    T.StructField("score", T.DoubleType()), T.StructField("scored_at", T.TimestampType()),
])


def _paths(state_dir: str) -> tuple[str, str]:
    return os.path.join(state_dir, "current"), os.path.join(state_dir, "daily_by_bucket")


def apply_prediction_batch(batch: DataFrame, state_dir: str, buckets: int = DEFAULT_BUCKETS) -> None:
    spark = batch.sparkSession
    current_path, daily_path = _paths(state_dir)
    rows = (batch.select(*PREDICTION_SCHEMA.fieldNames())
            .withColumn("classifier", normalise_text("classifier")).persist())
    try:
        if rows.isEmpty():
            return
        touched = [r["b"] for r in rows.select(
            bucket_of(["job_id", "classifier", "image_id"], buckets).alias("b")).distinct().collect()]
        merge_latest_predictions(spark, rows, current_path, buckets)
        current = spark.read.parquet(current_path).where(F.col("bucket").isin(touched))
        counts = (current.groupBy("bucket", "classifier", utc_date("scored_at").alias("day"))
                  .agg(F.count(F.lit(1)).alias("n"), F.sum(correct_flag()).cast("long").alias("correct")))
        (counts.repartition("bucket").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(daily_path))
    finally:
        rows.unpersist()


def start_prediction_accuracy(spark: SparkSession, source_dir: str, state_dir: str, checkpoint_dir: str,
                              max_files_per_trigger: int | None = None,
                              buckets: int = DEFAULT_BUCKETS) -> StreamingQuery:
    reader = spark.readStream.schema(PREDICTION_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return (reader.parquet(source_dir).writeStream
            .foreachBatch(lambda df, bid: apply_prediction_batch(df, state_dir, buckets))
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start())


def daily_accuracy(spark: SparkSession, state_dir: str) -> DataFrame:
    _current, daily_path = _paths(state_dir)
    return (spark.read.parquet(daily_path)
            .groupBy("classifier", "day")
            .agg(F.sum("n").cast("long").alias("n"), F.sum("correct").cast("long").alias("correct"))
            .withColumn("accuracy", F.col("correct") / F.col("n")))


PREDICTION_ACCURACY_STREAM_SQL = """
WITH latest AS (
  SELECT * FROM (
    SELECT lower(regexp_replace(classifier, '^\\s+|\\s+$', '', 'g')) AS classifier, actual, predicted, scored_at,
           row_number() OVER (PARTITION BY job_id, lower(regexp_replace(classifier, '^\\s+|\\s+$', '', 'g')), image_id
                              ORDER BY scored_at DESC, prediction_id DESC) AS rn
    FROM predictions) WHERE rn = 1
)
SELECT classifier, CAST(timezone('UTC', scored_at) AS DATE) AS day, count(*) AS n,
       sum(CASE WHEN predicted IS NOT NULL AND predicted = actual THEN 1 ELSE 0 END)::BIGINT AS correct,
       sum(CASE WHEN predicted IS NOT NULL AND predicted = actual THEN 1 ELSE 0 END) / count(*) AS accuracy
FROM latest GROUP BY 1, 2
"""
