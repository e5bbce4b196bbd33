"""Incremental ingest of digit file lines with Structured Streaming.

New line files dropped into a source folder are read as a file stream. Each micro-batch is
parsed with the batch ingest rules; valid rows are appended to the image table and invalid
data lines to a quarantine table, each under a ``batch_id=N`` folder that the batch
overwrites. A replayed batch (after a crash between writing and committing) therefore
rewrites the same folder instead of adding rows, and the checkpoint makes a restarted
query resume after the last committed batch: no line is lost or repeated. Arrival order
does not matter: the file source never drops late files, and no watermark is applied.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tessera.sources.digit_files import PARSED_LINES_SQL, parse_digit_lines, quarantine_rows, valid_digit_rows

LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()), T.StructField("line", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])


def write_ingest_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    parsed = parse_digit_lines(batch).persist()
    try:
        valid_digit_rows(parsed).write.mode("overwrite").parquet(
            os.path.join(out_dir, "images", f"batch_id={batch_id}"))
        quarantine_rows(parsed).write.mode("overwrite").parquet(
            os.path.join(out_dir, "quarantine", f"batch_id={batch_id}"))
    finally:
        parsed.unpersist()


def start_digit_ingest(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Process every line file available in ``source_dir`` now, then stop.

    Run it again (same ``checkpoint_dir``) after more files arrive to continue where it left off.
    """
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(source_dir)
    return (lines.writeStream
            .foreachBatch(lambda df, bid: write_ingest_batch(df, bid, out_dir))
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start())


def read_ingested_images(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out_dir, "images")).select(
        "line_id", "label", "file_name", "line_no", "features")


INCREMENTAL_DIGIT_INGEST_SQL = "WITH " + PARSED_LINES_SQL + """
SELECT line_id, label, file_name, line_no, list_transform(tok, lambda t: t::DOUBLE) AS features
FROM parsed WHERE status = 'valid'
"""
