"""Training mixes: a token budget split over a tree of sources by weights, and drawn from seeded epochs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlens.llm.columns import unused
from cartlens.sources.workspace import checkpoint_root

BROADCAST_LEAVES = 100_000


@dataclass(frozen=True)
class MixPolicy:
    """How a mix is drawn.

    weights: for each level from the root down, the target weight of a node by
    its value at that level; nodes that are not listed weigh 1, and nodes of
    weight 0 are left out. max_epochs: how often a document may be taken.
    budget: size of the mix as a share of all documents' size in tokens, see :func:`text_bytes`. seed: of the order in
    which documents are taken, which is another one in each epoch.
    """

    weights: Sequence[Mapping[str, float]] = field(default_factory=lambda: ({}, {}, {}))
    max_epochs: int = 4
    budget: float = 1.0
    seed: int = 0


def text_bytes(text: str = "text") -> Column:
    """The length of a text in UTF-8 bytes, as its measure in tokens.

    Byte-level tokens hold about the same number of bytes in all languages of
    one script (within 7 % for English, German, French and Spanish), and texts
    without spaces count in full.
    """
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def split_budget(leaves: DataFrame, levels: Sequence[str], policy: MixPolicy) -> DataFrame:
    """``leaves`` (levels, tokens) with the ``budget`` of each leaf.

    From the root down, every node's budget is split among its children by
    weight, but no child gets more than its documents can give in
    ``max_epochs``. What a child cannot take goes to its siblings by weight,
    and a parent is never given more than its children can take together; so
    only a shortage that the siblings cannot fill reaches the parent's own
    siblings. The split is exact: with children ordered by capacity over
    weight, a running sum shows which of them are full.
    """
    node = leaves.withColumn("capacity", F.col("tokens") * policy.max_epochs)
    for depth, level in enumerate(levels):
        weight = F.lit(1.0)
        for name, value in policy.weights[depth].items():
            weight = F.when(F.col(level) == name, F.lit(float(value))).otherwise(weight)
        node = node.withColumn(f"weight_{depth}", weight)
        node = node.withColumn("capacity", F.when(F.col(f"weight_{depth}") > 0, F.col("capacity")).otherwise(0))
    total = node.agg(F.least(F.sum("capacity"), F.floor(F.sum("tokens") * policy.budget)).alias("budget"))
    budgets = total
    for depth in range(len(levels)):
        above, here = list(levels[:depth]), list(levels[: depth + 1])
        children = node.groupBy(*here).agg(F.sum("capacity").alias("capacity"), F.max(f"weight_{depth}").alias("weight"))
        budgets = _fill(_join(children, budgets, above), above, levels[depth]).select(*here, "budget")
    return _join(leaves, budgets, levels)


def _join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join that matches null keys; without keys ``right`` is a single row."""
    if not keys:
        return left.withColumn("budget", right.scalar())
    names = [f"_{k}" for k in keys]
    right = right.withColumnsRenamed(dict(zip(keys, names)))
    same = F.lit(True)
    for key, name in zip(keys, names):
        same = same & F.col(key).eqNullSafe(F.col(name))
    return left.join(right, same).drop(*names)


def _fill(children: DataFrame, parent: Sequence[str], name: str) -> DataFrame:
    """Split each parent's ``budget`` by ``weight`` up to each child's ``capacity``.

    Children fill up in the order of capacity over weight. What is left per
    weight after those before a child rises while children are full and falls
    after, so its maximum is what the children that are not full get.
    """
    siblings = Window.partitionBy(*parent).orderBy(F.col("capacity") / F.col("weight"), name)
    full = F.coalesce(F.sum("capacity").over(siblings.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.sum("weight").over(siblings.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    return (
        children.where("weight > 0").withColumn("per_weight", (F.col("budget") - full) / left)
        .withColumn("per_weight", F.max("per_weight").over(Window.partitionBy(*parent)))
        .withColumn("budget", F.floor(F.greatest(F.lit(0), F.least("capacity", F.col("weight") * F.col("per_weight")))))
    )


def draw_mix(documents: DataFrame, levels: Mapping[str, Column], policy: MixPolicy = MixPolicy(), epoch: str = "epoch") -> DataFrame:
    """``documents`` once for each epoch in which they are taken, with its number from 1 in ``epoch``.

    ``levels`` names the tree's levels from the root down and says where each
    is read from. A leaf gives all its documents in every full epoch that its
    budget covers, and in the last epoch the first ones in seeded order whose
    tokens still fit. Null levels are nodes like any other. Null and empty texts
    cost nothing and come with every epoch up to the last one drawn from.
    Rows equal in doc_id and text are taken together.

    No leaf is sorted as a whole: a leaf of n rows is cut into sqrt(n) ranges of
    the order, their sums show in which one the budget ends, and only that range
    is ordered by row.
    """
    checkpoint_root(documents.sparkSession)
    names = [f"level_{i}" for i in range(len(levels))]
    rows = documents.select(
        *[c.alias(n) for n, c in zip(names, levels.values())], text_bytes().alias("tokens"), F.xxhash64("doc_id", "text").alias("row")
    ).checkpoint()
    leaves = rows.groupBy(*names).agg(F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("n"))
    full = F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens"))).otherwise(0)
    plan = (
        split_budget(leaves, names, policy).withColumn("full", full)
        .withColumn("rest", F.col("budget") - F.col("full") * F.col("tokens"))
        .withColumn("buckets", F.ceil(F.sqrt("n")))
        .drop("tokens", "budget", "n").checkpoint()
    )
    small = plan.count() <= BROADCAST_LEAVES

    def with_leaf(left: DataFrame, right: DataFrame, keys: Sequence[str], right_keys: Sequence[str], how: str = "inner") -> DataFrame:
        same = F.lit(True)
        for a, b in zip(keys, right_keys):
            same = same & F.col(a).eqNullSafe(F.col(b))
        return left.join(F.broadcast(right) if small else right, same, how)

    leaf = [f"leaf_{i}" for i in range(len(names))]
    plan = plan.withColumnsRenamed(dict(zip(names, leaf)))
    # Positions lie between 0 and 2^62, so that a bucket is a plain share of them.
    place = F.shiftrightunsigned(F.xxhash64("row", F.lit(policy.seed), "full"), 2)
    placed = with_leaf(rows, plan.where("rest > 0"), names, leaf).withColumn("place", place)
    placed = placed.withColumn("bucket", F.floor(F.col("place") / F.lit(float(1 << 62)) * F.col("buckets")))
    sums = placed.groupBy(*leaf, "bucket").agg(F.sum("tokens").alias("sum"), F.first("rest").alias("rest"))
    running = F.sum("sum").over(Window.partitionBy(*leaf).orderBy("bucket"))
    last = (
        sums.withColumn("until", running).where("until > rest")
        .groupBy(*leaf).agg(F.min_by(F.struct("bucket", (F.col("until") - F.col("sum")).alias("spent")), "bucket").alias("last"))
        .select(*[F.col(c).alias(f"last_{c}") for c in leaf], F.col("last.bucket").alias("last_bucket"), "last.spent")
    )
    at_end = with_leaf(placed, last, leaf, [f"last_{c}" for c in leaf]).where("bucket = last_bucket")
    spent = F.col("spent") + F.sum("tokens").over(Window.partitionBy(*leaf).orderBy("place"))
    cuts = (
        at_end.withColumn("spent", spent).where("spent > rest").groupBy(*leaf).agg(F.min("place").alias("cut"))
        .withColumnsRenamed({c: f"cut_{c}" for c in leaf})
    )
    plan = with_leaf(plan, cuts, leaf, [f"cut_{c}" for c in leaf], "left").select(*leaf, "full", "rest", "cut").checkpoint()

    own = unused(documents, *names, "row", "full", "rest", "cut", *leaf)
    mine, row = own[: len(names)], own[len(names)]
    renamed = dict(zip(["full", "rest", "cut", *leaf], own[len(names) + 1 :]))
    full, rest, cut = (F.col(renamed[c]) for c in ("full", "rest", "cut"))
    marked = documents.withColumns(dict(zip(mine, levels.values()))).withColumn(row, F.xxhash64("doc_id", "text"))
    marked = with_leaf(marked, plan.withColumnsRenamed(renamed), mine, [renamed[c] for c in leaf])
    place = F.shiftrightunsigned(F.xxhash64(row, F.lit(policy.seed), full), 2)
    taken = full + F.when((rest > 0) & (place < F.coalesce(cut, F.lit((1 << 63) - 1))), 1).otherwise(0)
    return marked.where(taken > 0).select(
        *[F.col(c) for c in documents.columns], F.explode(F.sequence(F.lit(1).cast("long"), taken.cast("long"))).alias(epoch)
    )
