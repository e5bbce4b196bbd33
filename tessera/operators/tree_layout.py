"""Where the nodes of a merge tree stand in its drawing, worked out by joins for trees of any size.

A node's place follows from its ancestors, and that of a merge from its two parts. Both are chains as long as
the tree is high, which for some linkages is nearly its number of leaves. Each round therefore lets every
node skip to what its neighbour already knows, so chains halve and a logarithmic number of rounds is enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import cut_lineage


def tree_children(merges: DataFrame) -> DataFrame:
    """``left`` and ``right`` node of each merge (``node``, minus its step) and ``left_size``, the leaves below the left one."""
    part = lambda column, side: F.struct(F.col(column).alias("cluster"), F.lit(side).alias("side"))
    sides = merges.select("lot_id", "step", "size", F.explode(F.array(part("left_id", 0), part("right_id", 1))).alias("part"))
    # A cluster goes by its least id, so the merge that made it is the one before with that id.
    before = Window.partitionBy("lot_id", "part.cluster").orderBy("step")
    made = sides.select("lot_id", "step", "part.side", F.coalesce(-F.lag("step").over(before).cast("long"), "part.cluster").alias("child"),
                        F.coalesce(F.lag("size").over(before), F.lit(1)).alias("leaves"))
    return made.groupBy("lot_id", (-F.col("step")).cast("long").alias("node")).agg(
        F.max(F.when(F.col("side") == 0, F.col("child"))).alias("left"), F.max(F.when(F.col("side") == 1, F.col("child"))).alias("right"),
        F.max(F.when(F.col("side") == 0, F.col("leaves"))).alias("left_size"))


def leaf_places(children: DataFrame) -> DataFrame:
    """``lot_id``, ``leaf`` and ``x``, its place from 1 when left parts are listed before right ones."""
    link = lambda side, shift: children.select("lot_id", F.col(side).alias("below"), F.col("node").alias("above"), shift.cast("long").alias("shift"))
    links = cut_lineage(link("left", F.lit(0)).unionByName(link("right", F.col("left_size"))))
    while not links.where("above is not null").isEmpty():
        upper = links.select("lot_id", F.col("below").alias("above"), F.col("above").alias("next"), F.col("shift").alias("more"))
        links = cut_lineage(links.join(upper, ["lot_id", "above"], "left").select(
            "lot_id", "below", F.col("next").alias("above"), (F.col("shift") + F.coalesce("more", F.lit(0))).alias("shift")))
    return links.where("below >= 0").select("lot_id", F.col("below").alias("leaf"), (F.col("shift") + 1).cast("double").alias("x"))


def merge_places(children: DataFrame, leaves: DataFrame) -> DataFrame:
    """``lot_id``, ``node`` and ``x`` of all nodes; a merge stands midway between its two parts.

    Every place is held as ``a * x(p) + b * x(q) + c``. Once at most one unknown is left in a node, those that
    refer to it can take over its formula.
    """
    no_node, none = F.lit(None).cast("long"), F.lit(0.0)
    formulas = children.select("lot_id", "node", F.col("left").alias("p"), F.lit(0.5).alias("a"), F.col("right").alias("q"), F.lit(0.5).alias("b"), none.alias("c")).unionByName(
        leaves.select("lot_id", F.col("leaf").alias("node"), no_node.alias("p"), none.alias("a"), no_node.alias("q"), none.alias("b"), F.col("x").alias("c")))
    formulas = cut_lineage(formulas)
    while not formulas.where("p is not null").isEmpty():
        simple = formulas.where("q is null").select("lot_id", F.col("node").alias("_to"), F.struct("p", "a", "c").alias("_known"))
        for unknown, factor in (("p", "a"), ("q", "b")):
            met = formulas.join(simple.withColumnRenamed("_to", unknown), ["lot_id", unknown], "left")
            found = F.col("_known").isNotNull()
            formulas = met.withColumns({
                "c": F.col("c") + F.when(found, F.col(factor) * F.col("_known.c")).otherwise(0.0),
                unknown: F.when(found, F.col("_known.p")).otherwise(F.col(unknown)),
                factor: F.when(found, F.col(factor) * F.col("_known.a")).otherwise(F.col(factor))}).drop("_known")
        last = F.col("p").isNull()
        formulas = cut_lineage(formulas.select("lot_id", "node", F.coalesce("p", "q").alias("p"), F.when(last, F.col("b")).otherwise(F.col("a")).alias("a"),
                                               F.when(~last, F.col("q")).alias("q"), F.when(last, 0.0).otherwise(F.col("b")).alias("b"), "c"))
    return formulas.select("lot_id", "node", F.col("c").alias("x"))


def layout_merge_table(kernels: DataFrame, merges: DataFrame) -> DataFrame:
    """``lot_id``, ``node``, ``x``, ``height`` and ``label`` of every leaf and merge of the lots in ``merges``."""
    children = cut_lineage(tree_children(merges))
    places = merge_places(children, leaf_places(children))
    named = merges.select("lot_id", (-F.col("step")).cast("long").alias("node"), "height", F.lit(None).cast("string").alias("label")).unionByName(
        kernels.select("lot_id", F.col("sample_id").alias("node"), F.lit(0.0).alias("height"), "label"))
    return places.join(named, ["lot_id", "node"]).select("lot_id", "node", "x", "height", "label")
