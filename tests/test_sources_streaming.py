import os
import tempfile

from pyspark.sql import functions as F

from tessera.sources import  sinks
from tessera.streaming import digit_ingest, prediction_accuracy

GOOD = ",".join(["-1"] * 255 + ["0.5"])


def _lines(spark, rows):
    return spark.createDataFrame(rows, "line_id long, file_name string, line_no long, line string")


def test_digit_stream_resumes_without_loss_or_repeats(spark):
    base = tempfile.mkdtemp(prefix="tessera-stream-")
    src, out, ckpt = (os.path.join(base, n) for n in ("src", "out", "ckpt"))
    from datetime import datetime
    rows = [(i, f"b/train_{i % 10}.dat", i, GOOD if i % 7 else "bad", datetime(2026, 1, 1 + i % 20))
            for i in range(1, 61)]
    df = spark.createDataFrame(rows, digit_ingest.LINE_SCHEMA)
    df.where("line_id <= 30").coalesce(1).write.mode("append").parquet(src)
    digit_ingest.start_digit_ingest(spark, src, out, ckpt, max_files_per_trigger=1).awaitTermination()
    df.where("line_id > 30").coalesce(1).write.mode("append").parquet(src)
    digit_ingest.start_digit_ingest(spark, src, out, ckpt, max_files_per_trigger=1).awaitTermination()
    # running again with nothing new changes nothing
    digit_ingest.start_digit_ingest(spark, src, out, ckpt).awaitTermination()
    got = [r["line_id"] for r in digit_ingest.read_ingested_images(spark, out).collect()]
    assert sorted(got) == [i for i in range(1, 61) if i % 7]


def test_merge_is_idempotent_and_order_free(spark):
    from datetime import datetime
    # made-up prediction log with a late re-score and a case variant of the classifier name
    rows = [
        (1, 1, "knn", 10, 3, 3, 0.9, datetime(2026, 1, 1)),
        (2, 1, " KNN", 10, 3, 5, 0.8, datetime(2026, 1, 9)),
        (3, 1, "svm", 10, 3, None, 0.5, datetime(2026, 1, 2)),
        (4, 2, "svm", 11, 4, 4, 0.7, datetime(2026, 1, 2)),
        (5, 2, "svm", 11, 4, 1, 0.7, datetime(2026, 1, 2)),
    ]
    log = spark.createDataFrame(rows, prediction_accuracy.PREDICTION_SCHEMA)
    a = os.path.join(tempfile.mkdtemp(prefix="tessera-merge-"), "t")
    b = os.path.join(tempfile.mkdtemp(prefix="tessera-merge-"), "t")
    sinks.merge_latest_predictions(spark, log, a, buckets=4)
    sinks.merge_latest_predictions(spark, log, a, buckets=4)
    sinks.merge_latest_predictions(spark, log.where("prediction_id >= 3"), b, buckets=4)
    sinks.merge_latest_predictions(spark, log.where("prediction_id < 3"), b, buckets=4)
    ta = sorted(sinks.read_current_predictions(spark, a).collect())
    tb = sorted(sinks.read_current_predictions(spark, b).collect())
    assert ta == tb
    assert {(r["job_id"], r["classifier"], r["image_id"]): r["prediction_id"] for r in ta} == {
        (1, "knn", 10): 2, (1, "svm", 10): 3, (2, "svm", 11): 5}
