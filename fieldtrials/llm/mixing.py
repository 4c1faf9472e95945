"""Mix sources to target weights under a token budget.

The sources form a tree, for example domain, language, source.  The budget
flows from the root down: a node's share goes to its children by weight, and
what a child cannot use goes to its siblings.  A node can use what all leaves
under it can, so only a shortage that no sibling covers reaches other branches.

Within a leaf, whole epochs take every document and the last one takes a prefix
of the documents in a seeded order.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldtrials.session import stored

#: Slices of the seeded order whose token sums are added up first.
SLICES = 4096


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: dict[tuple[str, ...], float],
                 budget: float, max_epochs: int) -> DataFrame:
    """``leaves`` (``levels`` and ``tokens``) with the ``budget`` of each.

    ``weights`` names nodes by their path from the root; a node without one
    weighs what its tokens do.  No leaf gets more than ``max_epochs`` times its
    tokens, and a node of weight 0 gets nothing: what is under it is of no use to
    the nodes above either.
    """
    spark, every = leaves.sparkSession, leaves
    for path, weight in weights.items():
        if weight <= 0:
            leaves = leaves.where(~reduce(and_, [F.col(level) == name for level, name in zip(levels, path)]))
    parents = None
    for depth in range(1, len(levels) + 1):
        path, above = levels[:depth], levels[:depth - 1]
        stated = [(*p, float(w)) for p, w in weights.items() if len(p) == depth]
        stated = spark.createDataFrame(stated, ", ".join([f"`{c}` string" for c in path] + ["weight double"]))
        nodes = (leaves.groupBy(*path).agg(F.sum("tokens").cast("double").alias("tokens")).join(stated, path, "left")
                 .withColumn("weight", F.coalesce("weight", F.col("tokens") / F.sum("tokens").over(Window.partitionBy(*above))))
                 .where("tokens > 0 AND weight > 0").withColumn("most", F.col("tokens") * max_epochs))
        nodes = nodes.join(parents, above) if above else nodes.withColumn("budget", F.lit(float(budget)))
        # Children fill up in the order of what they can take per weight.
        order = Window.partitionBy(*above).orderBy(F.col("most") / F.col("weight"), path[-1])
        earlier = order.rowsBetween(Window.unboundedPreceding, -1)
        nodes = nodes.withColumns({
            "left": F.col("budget") - F.coalesce(F.sum("most").over(earlier), F.lit(0.0)),
            "weights_left": F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))})
        nodes = nodes.withColumn("per_weight", F.col("left") / F.col("weights_left"))
        is_full = F.col("most") <= F.col("per_weight") * F.col("weight")
        level = F.max(F.when(~is_full, F.col("per_weight"))).over(Window.partitionBy(*above))
        parents = nodes.select(*path, F.when(is_full, F.col("most")).otherwise(level * F.col("weight")).alias("budget"))
    return every.join(parents, levels, "left").fillna(0.0, ["budget"])


def leaf_plan(docs: DataFrame, levels: list[str], weights: dict[tuple[str, ...], float], budget_share: float,
              max_epochs: int, seed: int) -> DataFrame:
    """Per leaf, its whole ``epochs`` and the ``cut`` in the order of the next one.

    ``docs`` has ``levels``, ``doc_id`` and ``tokens``; it is read several times.
    """
    leaves = stored(docs.groupBy(*levels).agg(F.sum("tokens").alias("tokens")), "leaves")
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    plan = leaf_budgets(leaves, levels, weights, total * budget_share, max_epochs)
    plan = stored(plan.withColumn("epochs", F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9))
                                  .otherwise(0).cast("int"))
                  .withColumn("rest", F.greatest(F.lit(0.0), F.col("budget") - F.col("epochs") * F.col("tokens"))), "leaf-budgets")
    ordered = (docs.join(plan.drop("tokens"), levels).where("rest >= 1").withColumn("place", _place(seed))
               .withColumn("slice", F.expr(f"shiftrightunsigned(place, {64 - SLICES.bit_length()})")))
    slices = ordered.groupBy(*levels, "slice").agg(F.sum("tokens").alias("slice_tokens"), F.first("rest").alias("rest"))
    before = Window.partitionBy(*levels).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("slices_before", F.coalesce(F.sum("slice_tokens").over(before), F.lit(0)))
    last = slices.where("slices_before < rest AND slices_before + slice_tokens >= rest")
    within = Window.partitionBy(*levels, "slice").orderBy("place").rangeBetween(Window.unboundedPreceding, -1)
    cuts = (ordered.drop("rest").join(last, [*levels, "slice"])
            .withColumn("before", F.col("slices_before") + F.coalesce(F.sum("tokens").over(within), F.lit(0)))
            .where("before < rest").groupBy(*levels).agg(F.max("place").alias("cut")))
    return stored(plan.join(cuts, levels, "left").select(*levels, "epochs", "cut"), "leaf-plan")


def _place(seed: int, epochs: str = "epochs") -> Column:
    """A document's place (a non-negative number) in the order of its leaf's last epoch."""
    return F.expr(f"shiftrightunsigned(xxhash64({int(seed)}, {epochs}, doc_id), 1)")


def mix(docs: DataFrame, levels: dict[str, Column], weights: dict[tuple[str, ...], float],
        budget_share: float = 1.0, max_epochs: int = 4, seed: int = 1) -> DataFrame:
    """``docs`` as often as the mix takes them, with ``mix_epoch`` (from 1).

    ``levels`` names the tree's levels and says how to find them in a row; a
    null value is a node named ``(none)``.  ``budget_share`` is the budget as a
    share of the words in ``docs``.  A document of the last epoch is taken if the
    words before it are within the leaf's budget, so a leaf may pass its budget
    by one document.  Rows that repeat an id are taken together; leaves without
    any words are left out.  Texts are not shuffled: only counts and ids are.
    Columns of ``docs`` named like those of the levels (``mix_`` and the level's
    name) or ``mix_epoch`` give way.
    """
    names = [f"mix_{name}" for name in levels]
    placed = docs.withColumns({n: F.coalesce(c.cast("string"), F.lit("(none)")) for n, c in zip(names, levels.values())})
    counts = stored(placed.select(*names, "doc_id", word_count(F.col("text")).alias("tokens")), "mix-counts")
    plan = leaf_plan(counts, names, weights, budget_share, max_epochs, seed).withColumnsRenamed(
        {"epochs": "__mix_epochs", "cut": "__mix_cut"})
    times = F.col("__mix_epochs") + F.when(_place(seed, "__mix_epochs") <= F.col("__mix_cut"), 1).otherwise(0)
    return (placed.join(plan, names).withColumn("__mix_times", times).where("__mix_times > 0")
            .withColumn("mix_epoch", F.explode(F.sequence(F.lit(1), F.col("__mix_times"))))
            .drop("__mix_times", "__mix_epochs", "__mix_cut"))
