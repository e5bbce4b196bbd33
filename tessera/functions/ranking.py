"""Order-dependent numbering that stays distributed when one group holds most rows.

``head_per_group`` keeps the first n rows of each group. Spark plans a filter
``row_number() <= n`` over a window as a per-task ``WindowGroupLimit`` before the shuffle,
so each task sends at most n rows per group and a hot group never reaches one task whole.

``blocked_row_number`` numbers *all* rows of a group in order. A plain window would send
a hot group to one task, so rows are first cut into blocks of consecutive order-key values
(``key div block_size``). Rows are numbered inside each bounded block, and each block's
offset is a running count over the small per-block table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 4096


def head_per_group(df: DataFrame, group_cols: list[str], order_cols: list[str | Column], n: int,
                   rank_col: str = "rank") -> DataFrame:
    """First ``n`` rows of every group by ``order_cols`` (unique order), ranked from 1."""
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    return ranked.where(F.col(rank_col) <= F.lit(n))


def blocked_row_number(df: DataFrame, group_cols: list[str], block_key: str,
                       order_cols: list[str], out_col: str = "row_number",
                       lead_cols: list[str] | None = None,
                       block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Row number from 1 within ``group_cols`` by ``lead_cols + order_cols``, no group window.

    ``block_key`` must be an integral column and the first of ``order_cols``; rows are cut
    into blocks of ``(lead_cols, block_key div block_size)``. The numbering equals
    ``row_number() over (partition by group_cols order by lead_cols, order_cols)``.
    """
    lead = list(lead_cols or [])
    blk = "_blk"
    blocked = df.withColumn(blk, F.floor(F.col(block_key) / F.lit(block_size)).cast("long"))
    counts = blocked.groupBy(*group_cols, *lead, blk).agg(F.count(F.lit(1)).alias("_cnt"))
    base = Window.partitionBy(*group_cols) if group_cols else Window
    wsum = base.orderBy(*lead, blk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_cnt").over(wsum), F.lit(0))).drop("_cnt")
    win = Window.partitionBy(*group_cols, *lead, blk).orderBy(*order_cols)
    local = blocked.withColumn("_local", F.row_number().over(win))
    return (local.join(offsets, [*group_cols, *lead, blk])
            .withColumn(out_col, (F.col("_off") + F.col("_local")).cast("long"))
            .drop(blk, "_off", "_local"))
