"""Each query with a SQL statement of what it returns is compared with DuckDB on the same tables."""

import math
import os

import duckdb
import pytest
from tessera.streaming import prediction_accuracy


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, 6)
        return 0.0 if r == 0 else r
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "isoformat"):
        return str(v)[:19]
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def compare(spark, folder, fn, sql):
    con = duckdb.connect()
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM '{folder}/{name}'")
    expected = con.execute(sql).fetchall()
    columns = [d[0] for d in con.description]
    df = fn(spark, folder)
    got = df.collect()
    assert df.columns == columns
    a = sorted((tuple(_norm(x) for x in r) for r in got), key=_key)
    b = sorted((tuple(_norm(x) for x in r) for r in expected), key=_key)
    assert a == b


def test_prediction_stream_equals_sql_over_the_whole_log(spark, data_dir, tmp_path):
    def stream(spark, folder):
        log = spark.read.parquet(os.path.join(folder, "predictions.parquet")).select(*prediction_accuracy.PREDICTION_SCHEMA.fieldNames())
        source, state = str(tmp_path / "source"), str(tmp_path / "state")
        # Later predictions arrive first, and the stream stops between the two parts.
        for part in ("prediction_id % 2 = 1", "prediction_id % 2 = 0"):
            log.where(part).orderBy("prediction_id", ascending=False).coalesce(1).write.mode("append").parquet(source)
            prediction_accuracy.start_prediction_accuracy(spark, source, state, str(tmp_path / "checkpoint")).awaitTermination()
        return prediction_accuracy.daily_accuracy(spark, state)

    compare(spark, os.path.join(data_dir, "sf0.001"), stream, prediction_accuracy.PREDICTION_ACCURACY_STREAM_SQL)
