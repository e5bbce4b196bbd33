"""Distributed second-moment matrices, eigen-decompositions and model application.

Everything that grows with the number of rows runs as a Spark job:

* ``gram_by_group`` scans the rows once. Each task folds its Arrow batches into one d x d
  partial ``X'X`` (and column sums) per group it holds; the partials are summed by a
  ``groupBy(group, row)`` whose 256 ``sum`` aggregates combine map-side, so the shuffle
  carries d rows per group per task, never the input rows, and the final reduce is spread
  over ``groups x d`` keys rather than one task per group.
* ``eigen_by_group`` decomposes each group's d x d sum in its own task
  (``applyInPandas`` over d rows per group: bounded by d, not by the data).
* ``apply_by_group`` broadcasts per-group matrices whose total size is checked against a
  budget and multiplies Arrow batches in place, with no shuffle of the rows. Beyond the
  budget the groups are split into chunks, one pass and one broadcast per chunk.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import spread_groups

# Largest model, in bytes of float64 entries, that is broadcast in one piece.
BROADCAST_BUDGET_BYTES = 256 * 1024 * 1024

SUM_ROW = -1  # row index that carries the column sums and the row count in a gram table


def vectors_to_numpy(column: pa.Array | pa.ChunkedArray, d: int) -> np.ndarray:
    """An Arrow list<double> column of equal-length vectors as an (n, d) float64 matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.list_(pa.float64()))
    n = len(column)
    if n == 0:
        return np.zeros((0, d))
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    return values.reshape(n, d)


def numpy_to_vectors(matrix: np.ndarray) -> pa.Array:
    """An (n, k) matrix as an Arrow list<double> column."""
    n, k = matrix.shape
    offsets = pa.array(np.arange(0, (n + 1) * k, k, dtype=np.int32) if n else np.zeros(1, np.int32))
    return pa.ListArray.from_arrays(offsets, pa.array(np.ascontiguousarray(matrix, dtype=np.float64).ravel()))


def _group_field(df: DataFrame, group_col: str | None) -> T.StructField:
    if group_col is None:
        return T.StructField("_group", T.IntegerType())
    return df.schema[group_col]


def gram_by_group(df: DataFrame, vec_col: str, d: int, group_col: str | None = None,
                  center_rows: bool = False) -> DataFrame:
    """Per-group ``X'X`` of the vectors in ``vec_col``, as a long table of matrix rows.

    Returns ``(group, i, row array<double>, n long)``: rows ``i = 0..d-1`` of the summed
    ``X'X``, plus one row ``i = -1`` holding the column sums with ``n`` = number of rows.
    With ``center_rows`` each vector first has its own mean subtracted.
    The group column keeps its name; without one a constant ``_group`` = 0 is used.
    """
    gfield = _group_field(df, group_col)
    gname = gfield.name
    src = df.select((F.col(group_col) if group_col else F.lit(0)).alias(gname), F.col(vec_col).alias("v"))
    out_schema = T.StructType([
        T.StructField(gname, gfield.dataType),
        T.StructField("i", T.IntegerType()),
        T.StructField("row", T.ArrayType(T.DoubleType())),
        T.StructField("n", T.LongType()),
    ])

    def partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc: dict[Any, list] = {}
        for batch in batches:
            if batch.num_rows == 0:
                continue
            keys = batch.column(0).to_pylist()
            x = vectors_to_numpy(batch.column(1), d)
            if center_rows:
                x = x - x.mean(axis=1, keepdims=True)
            frame = pd.Series(np.arange(len(keys))).groupby(pd.Series(keys, dtype=object), dropna=False)
            for key, idx in frame.indices.items():
                rows = x[idx]
                k = None if (isinstance(key, float) and np.isnan(key)) else key
                slot = acc.get(k)
                if slot is None:
                    slot = [np.zeros((d, d)), np.zeros(d), 0]
                    acc[k] = slot
                slot[0] += rows.T @ rows
                slot[1] += rows.sum(axis=0)
                slot[2] += rows.shape[0]
        for key, (gram, sums, count) in acc.items():
            mat = np.vstack([sums[None, :], gram])
            yield pa.RecordBatch.from_arrays(
                [pa.array([key] * (d + 1), type=_arrow_type(gfield.dataType)),
                 pa.array(np.arange(-1, d, dtype=np.int32)),
                 numpy_to_vectors(mat),
                 pa.array([count] + [0] * d, type=pa.int64())],
                schema=pa.schema([
                    pa.field(gname, _arrow_type(gfield.dataType)),
                    pa.field("i", pa.int32()),
                    pa.field("row", pa.list_(pa.float64())),
                    pa.field("n", pa.int64()),
                ]))

    # One d x d partial per group per task: fold many input splits into each task so the
    # number of partials follows the cluster's cores, not the number of input files.
    tasks = 2 * df.sparkSession.sparkContext.defaultParallelism
    part = src.coalesce(tasks).mapInArrow(partials, out_schema)
    return sum_vectors(part, [gname, "i"], "row", d)


def sum_vectors(rows: DataFrame, keys: list[str], vec_col: str, d: int) -> DataFrame:
    """Element-wise sum of equal-length vectors (and of ``n``) per key.

    Within ``spark.sql.codegen.maxFields`` this is one ``sum`` per position: Spark combines
    partials map-side in generated code and the shuffle carries one partial per key and task.
    Wider vectors would turn whole-stage code generation off, so each key's partials (one per
    producing task) are added in NumPy in their own group instead.
    """
    limit = int(rows.sparkSession.conf.get("spark.sql.codegen.maxFields", "100"))
    if d + len(keys) + 1 <= limit:
        return rows.groupBy(*keys).agg(
            F.array(*[F.sum(F.col(vec_col)[j]) for j in range(d)]).alias(vec_col),
            F.sum("n").cast("long").alias("n"))
    schema = T.StructType([rows.schema[k] for k in keys]
                          + [T.StructField(vec_col, T.ArrayType(T.DoubleType())), T.StructField("n", T.LongType())])

    def add(pdf: pd.DataFrame) -> pd.DataFrame:
        total = np.vstack(pdf[vec_col].to_numpy()).sum(axis=0) if len(pdf) else np.zeros(d)
        out = {k: [pdf[k].iloc[0]] for k in keys}
        out[vec_col] = [total.tolist()]
        out["n"] = [int(pdf["n"].sum())]
        return pd.DataFrame(out)

    return rows.groupBy(*keys).applyInPandas(add, schema)


def _arrow_type(dt: T.DataType) -> pa.DataType:
    mapping = {
        T.IntegerType: pa.int32(), T.LongType: pa.int64(), T.StringType: pa.string(),
        T.ShortType: pa.int16(), T.ByteType: pa.int8(), T.DoubleType: pa.float64(),
    }
    for cls, at in mapping.items():
        if isinstance(dt, cls):
            return at
    raise TypeError(f"unsupported group column type {dt}")


def fix_signs(vectors: np.ndarray) -> np.ndarray:
    """Flip each column so that its largest-magnitude entry is positive (first on ties)."""
    if vectors.size == 0:
        return vectors
    idx = np.argmax(np.abs(vectors), axis=0)
    signs = np.sign(vectors[idx, np.arange(vectors.shape[1])])
    signs[signs == 0] = 1.0
    return vectors * signs


def eigen_from_gram(gram: np.ndarray, n: int, max_components: int | None = None
                    ) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (decreasing) and sign-fixed unit eigenvectors (columns) of ``gram``."""
    d = gram.shape[0]
    sym = (gram + gram.T) / 2.0
    values, vectors = np.linalg.eigh(sym)
    order = np.argsort(-values, kind="stable")
    values = values[order]
    vectors = vectors[:, order]
    m = min(n, d) if max_components is None else min(n, d, max_components)
    return values[:m], fix_signs(vectors[:, :m])


def eigen_by_group(gram: DataFrame, d: int, centered: bool = False,
                   max_components: int | None = None) -> DataFrame:
    """Decompose each group's summed ``X'X`` (output of ``gram_by_group``).

    Returns ``(group, component, eigenvalue, sdev, loading array<double>, n)`` with
    components numbered from 1 by decreasing eigenvalue, ``min(n, d)`` of them, and
    ``sdev = sqrt(max(eigenvalue, 0) / (n - 1))`` (null when n is 1). With ``centered`` the
    column means are removed first (``X'X - s s' / n``), which fits a centred PCA.
    """
    gname = gram.columns[0]
    gtype = gram.schema[gname].dataType
    schema = T.StructType([
        T.StructField(gname, gtype),
        T.StructField("component", T.IntegerType()),
        T.StructField("eigenvalue", T.DoubleType()),
        T.StructField("sdev", T.DoubleType()),
        T.StructField("loading", T.ArrayType(T.DoubleType())),
        T.StructField("n", T.LongType()),
    ])

    def decompose(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("i")
        key = pdf[gname].iloc[0]
        sums_row = pdf[pdf["i"] == SUM_ROW]
        n = int(sums_row["n"].iloc[0])
        mat = np.vstack(pdf[pdf["i"] >= 0]["row"].to_numpy())
        if centered and n > 0:
            s = np.asarray(sums_row["row"].iloc[0], dtype=np.float64)
            mat = mat - np.outer(s, s) / n
        values, vectors = eigen_from_gram(mat, n, max_components)
        m = len(values)
        sdev = (np.sqrt(np.clip(values, 0, None) / (n - 1)) if n > 1 else np.full(m, np.nan))
        return pd.DataFrame({
            gname: [key] * m,
            "component": np.arange(1, m + 1, dtype=np.int32),
            "eigenvalue": values,
            "sdev": sdev,
            "loading": [vectors[:, j].tolist() for j in range(m)],
            "n": np.full(m, n, dtype=np.int64),
        })

    out = spread_groups(gram, gname).groupBy(gname).applyInPandas(decompose, schema)
    return out.withColumn("sdev", F.when(F.isnan("sdev"), None).otherwise(F.col("sdev")))


def collect_matrices(model: DataFrame, group_col: str, index_col: str, vec_col: str,
                     budget_bytes: int = BROADCAST_BUDGET_BYTES) -> dict[Any, np.ndarray]:
    """Gather a per-group model (one vector per (group, index)) as {group: (k, d) matrix}.

    The model is bounded by groups x components x d; its size is checked first so that a
    model too large to hold in one piece fails loudly instead of exhausting the driver.
    """
    shape = model.agg(F.count(F.lit(1)).alias("rows"),
                      F.max(F.size(vec_col)).alias("width")).first()
    rows = shape["rows"] or 0
    width = shape["width"] or 0
    size = rows * max(width, 0) * 8
    if size > budget_bytes:
        raise ValueError(
            f"model of {rows} vectors x {width} values ({size} bytes) exceeds the broadcast "
            f"budget of {budget_bytes} bytes; apply it per group chunk instead")
    out: dict[Any, list] = {}
    for r in model.select(group_col, index_col, vec_col).orderBy(group_col, index_col).toLocalIterator():
        out.setdefault(r[0], []).append(r[2])
    return {k: np.asarray(v, dtype=np.float64) for k, v in out.items()}


def model_size_chunks(model: DataFrame, group_col: str, vec_col: str,
                      budget_bytes: int = BROADCAST_BUDGET_BYTES) -> list[list[Any]]:
    """Split the groups of a per-group model into chunks whose matrices fit the budget."""
    sizes = (model.groupBy(group_col)
             .agg(F.sum(F.size(vec_col)).alias("values"))
             .orderBy(group_col).collect())
    chunks: list[list[Any]] = []
    current: list[Any] = []
    used = 0
    for row in sizes:
        need = int(row["values"]) * 8
        if current and used + need > budget_bytes:
            chunks.append(current)
            current, used = [], 0
        current.append(row[group_col])
        used += need
    if current:
        chunks.append(current)
    return chunks


def apply_by_group(df: DataFrame, group_col: str | None, vec_col: str, d: int,
                   matrices: dict[Any, np.ndarray],
                   fn: Callable[[Any, np.ndarray, Any], np.ndarray],
                   out_col: str, keep_cols: list[str]) -> DataFrame:
    """Transform each row's vector with its group's broadcast matrix.

    ``fn(group_key, x_batch (n, d), matrix) -> (n, k)``. Rows whose group has no matrix are
    dropped. Runs as ``mapInArrow`` over the input partitions: no shuffle.
    """
    spark = df.sparkSession
    shared = spark.sparkContext.broadcast(matrices)
    gname = group_col if group_col else "_group"
    src = df.select(*keep_cols, *([] if group_col in keep_cols or group_col is None else [group_col]),
                    F.col(vec_col).alias("_v"))
    if group_col is None:
        src = src.withColumn("_group", F.lit(0))
    in_schema = src.schema
    keep_fields = [in_schema[c] for c in keep_cols]
    out_schema = T.StructType(keep_fields + [T.StructField(out_col, T.ArrayType(T.DoubleType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mats = shared.value
        for batch in batches:
            if batch.num_rows == 0:
                continue
            tbl = pa.Table.from_batches([batch])
            keys = tbl.column(gname).to_pylist()
            x = vectors_to_numpy(tbl.column("_v"), d)
            groups = pd.Series(np.arange(len(keys))).groupby(pd.Series(keys, dtype=object))
            for key, idx in groups.indices.items():
                mat = mats.get(key)
                if mat is None:
                    continue
                result = fn(key, x[idx], mat)
                take = pa.array(idx)
                cols = [tbl.column(c).take(take) for c in keep_cols]
                cols = [c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in cols]
                yield pa.RecordBatch.from_arrays(cols + [numpy_to_vectors(result)],
                                                 names=keep_cols + [out_col])

    return src.mapInArrow(run, out_schema)


def apply_model_by_group(df: DataFrame, model: DataFrame, group_col: str | None,
                         index_col: str, model_vec_col: str, vec_col: str, d: int,
                         fn: Callable[[Any, np.ndarray, Any], np.ndarray], out_col: str,
                         keep_cols: list[str], prepare: Callable[[np.ndarray], Any] | None = None,
                         budget_bytes: int = BROADCAST_BUDGET_BYTES) -> DataFrame:
    """Apply a per-group model (rows ``(group, index, vector)``) to the rows of ``df``.

    The model's size is checked; groups are split into chunks that each fit the broadcast
    budget, and each chunk is one map-only pass over the rows of its groups.
    ``prepare`` turns a group's stacked (k, d) model matrix into what ``fn`` receives.
    """
    mgroup = group_col if group_col else "_group"
    if group_col is None:
        model = model.withColumn("_group", F.lit(0)) if "_group" not in model.columns else model
    chunks = model_size_chunks(model, mgroup, model_vec_col, budget_bytes)
    parts = []
    for chunk in chunks:
        sub = model.where(F.col(mgroup).isin(chunk)) if len(chunks) > 1 else model
        mats = collect_matrices(sub, mgroup, index_col, model_vec_col, budget_bytes)
        if prepare is not None:
            mats = {k: prepare(v) for k, v in mats.items()}
        rows = df.where(F.col(group_col).isin(chunk)) if (len(chunks) > 1 and group_col) else df
        parts.append(apply_by_group(rows, group_col, vec_col, d, mats, fn, out_col, keep_cols))
    if not parts:
        spark = df.sparkSession
        schema = T.StructType([df.schema[c] for c in keep_cols]
                              + [T.StructField(out_col, T.ArrayType(T.DoubleType()))])
        return spark.createDataFrame([], schema)
    result = parts[0]
    for extra in parts[1:]:
        result = result.unionByName(extra)
    return result
