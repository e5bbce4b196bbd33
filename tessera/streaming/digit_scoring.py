"""Labelling digit file lines as they arrive, with a model fitted on stored images.

The model reduces an image to its leading principal components and classifies it by naive Bayes. It is a
few small arrays, fitted once and sent with the tasks of every micro-batch. Lines are parsed by the rules of
the batch ingest; valid ones are appended with their predicted digit and invalid ones to a quarantine
table. Each micro-batch owns one folder in both tables and overwrites it when it is repeated, so a stop at
any moment neither loses nor repeats a line.
"""

from __future__ import annotations

import os
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.linalg import collect_matrices
from tessera.operators.classify import gathered_naive_bayes, naive_bayes_labels
from tessera.operators.pca import fit_by_group, project_by_group
from tessera.session import cut_lineage
from tessera.sources.digit_files import parse_digit_lines, quarantine_rows, valid_digit_rows
from tessera.streaming.digit_ingest import LINE_SCHEMA


class DigitModel(NamedTuple):
    """Loadings (components x pixels) and the naive Bayes model of the scores on them."""

    loadings: np.ndarray
    bayes: tuple

    def predicted(self, features: Column) -> Column:
        @F.pandas_udf("int")
        def predict(rows: pd.Series) -> pd.Series:
            return pd.Series(naive_bayes_labels(self.bayes, np.vstack(rows.to_numpy()) @ self.loadings.T) if len(rows) else [], dtype="int32")

        return predict(features)


def fit_digit_model(clean: DataFrame, k: int = 50) -> DigitModel:
    """Fit on all ``clean`` images: ``k`` uncentred components, then naive Bayes on the scores."""
    components = fit_by_group(clean, None).where(F.col("component") <= k)
    scores = cut_lineage(project_by_group(clean.withColumnRenamed("label", "_label"), components, ["_label"], group_col=None))
    loadings = collect_matrices(components, "_group", "component", "loading")[0]
    return DigitModel(loadings, gathered_naive_bayes(scores, "scores", len(loadings)))


def write_scored_batch(batch: DataFrame, batch_id: int, model: DigitModel, out_dir: str) -> None:
    """Write one micro-batch to its own folders of the tables ``scored`` and ``quarantine``."""
    parsed = parse_digit_lines(batch).persist()
    try:
        valid_digit_rows(parsed).select("line_id", "label", model.predicted(F.col("features")).alias("predicted")).write.mode(
            "overwrite").parquet(os.path.join(out_dir, "scored", f"batch_id={batch_id}"))
        quarantine_rows(parsed).write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine", f"batch_id={batch_id}"))
    finally:
        parsed.unpersist()


def start_digit_scoring(spark: SparkSession, model: DigitModel, source_dir: str, out_dir: str, checkpoint_dir: str,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Label every line file available in ``source_dir`` now, then stop; start it again to go on with later files."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return (reader.parquet(source_dir).writeStream
            .foreachBatch(lambda batch, batch_id: write_scored_batch(batch, batch_id, model, out_dir))
            .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())


def read_scored_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out_dir, "scored")).select("line_id", "label", "predicted")
