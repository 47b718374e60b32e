"""A Merkle manifest of a dataset: one digest for all rows, and a short proof for each.

Every row is hashed to a leaf.  The leaves of each group, in order, are hashed in
pairs up to one subroot, and the subroots of all groups up to the root.  Only
every few levels are written down.  A proof needs the levels between too: they are
hashed again from the stored nodes below, one aligned block at a time, and dropped
once the block's proofs are out.  So no task ever holds more than one block, and
what is stored stays close to the leaves themselves.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wicketry.operators.keys import number_rows
from wicketry.session import staged_table

# Levels hashed again between two stored ones: a block has at most 2 ** _LEVELS nodes.
_LEVELS = 8
_STEPS = "array<struct<before:string,after:string>>"


def row_digest(*columns: str | Column) -> Column:
    """SHA-256 of a row: each value as its UTF-8 length, a colon and its text; null as ``-``."""
    def field(c: str | Column) -> Column:
        text = (F.col(c) if isinstance(c, str) else c).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, columns)), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that ``proof`` gives for ``leaf``: equal to the manifest's root if the row is unchanged."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def _parents(nodes: Column) -> Column:
    return F.transform(F.sequence(F.lit(0), (F.size(nodes) - 1).cast("int"), F.lit(2)),
                       lambda i: F.sha2(F.concat(F.get(nodes, i), F.coalesce(F.get(nodes, i + 1), F.lit(""))), 256))


def _height(n: Column) -> Column:
    """Levels to hash above a stored level of ``n`` nodes: up to the next stored one, or to a single node."""
    return F.least(F.lit(_LEVELS), F.length(F.conv((n - 1).cast("string"), 10, 2)) * (n > 1).cast("int"))


@dataclass(frozen=True)
class _Tree:
    """Stored levels, leaves first, each with ``part, n, place, digest``; and one ``digest`` per ``part``."""
    levels: list[DataFrame]
    roots: DataFrame


def _blocks(level: DataFrame, *carried: str) -> DataFrame:
    """Each aligned block of a stored level as one row, its nodes in order."""
    node = F.struct("place", "digest", *carried)
    return level.groupBy("part", "n", F.shiftright("place", _LEVELS).alias("block")).agg(
        F.array_sort(F.collect_list(node), lambda a, b: (a["place"] - b["place"]).cast("int")).alias("nodes"))


def _tree(leaves: DataFrame, name: str) -> _Tree:
    """Hash the leaves of every part up to one node; parts of one node are their own root."""
    levels = [leaves]
    most = leaves.agg(F.max("n")).first()[0] or 0
    while most > 1:
        height = _height(F.col("n"))
        top = F.aggregate(F.sequence(F.lit(0), height), F.col("nodes.digest"),
                          lambda nodes, i: F.when(i == 0, nodes).otherwise(_parents(nodes)))
        above = _blocks(levels[-1].select("part", "n", "place", "digest")).select(
            "part", F.ceil(F.col("n") / (1 << _LEVELS)).cast("bigint").alias("n"),
            F.col("block").alias("place"), F.get(top, F.lit(0)).alias("digest"))
        levels.append(staged_table(above, f"{name}-level-{_LEVELS * len(levels)}"))
        most = -(-most // (1 << _LEVELS))
    return _Tree(levels, levels[-1].select("part", "digest"))


def _proofs(tree: _Tree, above: DataFrame, carried: list[str]) -> DataFrame:
    """The steps from each leaf to the root of its part, then those of ``above``.

    ``above`` has one row per ``part`` with ``steps`` and columns that go down
    unchanged.  The walk starts at the highest stored level.
    """
    kept = [c for c in above.columns if c not in ("part", "steps")]
    paths = above.withColumn("place", F.lit(0).cast("bigint"))
    for depth, level in reversed(list(enumerate(tree.levels))):
        own = carried if depth == 0 else []
        if depth == len(tree.levels) - 1:
            # One node for each part: its steps are those of the part.
            paths = level.join(paths.drop("place"), "part").select("part", "place", "steps", *kept, *own)
            continue
        # All nodes between this stored level and the next, for one block at a time.
        regrown = F.aggregate(
            F.sequence(F.lit(0), _height(F.col("n"))), F.array().cast("array<array<string>>"),
            lambda grown, i: F.concat(grown, F.array(F.when(i == 0, F.col("nodes.digest")).otherwise(
                _parents(F.element_at(grown, -1))))))
        # A one-element generator keeps the hashing from being copied into every use below.
        blocks = _blocks(level, *own).select(
            "part", F.col("block").alias("place"), "nodes", _height(F.col("n")).alias("height"),
            F.explode(F.array(regrown)).alias("regrown"))

        def steps(i: Column) -> Column:
            def step(nodes: Column, up: Column) -> Column:
                at = F.floor(i / F.pow(F.lit(2), up)).cast("int")
                left = at % 2 == 1
                return F.struct(F.when(left, F.get(nodes, at - 1)).otherwise("").alias("before"),
                                F.when(left, "").otherwise(F.coalesce(F.get(nodes, at + 1), F.lit(""))).alias("after"))
            return F.transform(F.slice("regrown", F.lit(1), F.col("height")), step)

        members = F.transform("nodes", lambda node, i: F.struct(node.alias("node"), steps(i).alias("own_steps")))
        paths = (blocks.join(paths, ["part", "place"])
                 .select("part", "steps", *kept, F.explode(members).alias("m"))
                 .select("part", F.col("m.node.place").alias("place"),
                         F.concat("m.own_steps", "steps").alias("steps"), *kept,
                         *[F.col("m.node")[c].alias(c) for c in own]))
    return paths


def manifest_proofs(rows: DataFrame, leaf: Column, group: str, order: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """``leaf, subroot, root`` and ``proof`` for every row, with its ``order`` and ``keep`` columns.

    Groups are ordered by their text, null first; rows within a group by
    ``order``, null first, and where that is equal by ``leaf``, so that repeated
    rows are leaves of their own.  A group of any share of the rows is dealt over
    all tasks.  ``proof`` lists, from the leaf up, what stands before and after
    the node when its parent is hashed; see ``fold``.  No rows give no result.
    """
    carried = ["order_value", "leaf", *[f"keep_{c}" for c in keep]]
    # Sorts like the group itself, with null before the empty text.
    part = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = rows.select(part.alias("part"), F.col(order).alias("order_value"), leaf.alias("leaf"),
                         *[F.col(c).alias(f"keep_{c}") for c in keep])
    numbered = number_rows(leaves, ["part", "order_value", "leaf"], "at", start=0)
    sizes = numbered.groupBy("part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    placed = numbered.join(sizes, "part").select(
        "part", "n", (F.col("at") - F.col("first")).alias("place"), F.col("leaf").alias("digest"), *carried)
    groups = _tree(staged_table(placed, "manifest-leaves"), "manifest")

    subroots = number_rows(groups.roots.withColumnRenamed("part", "group"), ["group"], "place", start=0)
    n_groups = subroots.count()
    top = _tree(subroots.select(F.lit("").alias("part"), F.lit(n_groups).cast("bigint").alias("n"), "place",
                                "digest", F.col("digest").alias("subroot"), "group"), "manifest-top")
    root = top.roots.select("part", F.array().cast(_STEPS).alias("steps"), F.col("digest").alias("root"))
    above = _proofs(top, root, ["subroot", "group"]).select(
        F.col("group").alias("part"), "steps", "subroot", "root")
    proofs = _proofs(groups, above, carried)
    return proofs.select(F.col("order_value").alias(order), "leaf", "subroot", "root", F.col("steps").alias("proof"),
                         *[F.col(f"keep_{c}").alias(c) for c in keep])
