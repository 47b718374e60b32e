"""The smallest parts in which two JSON documents differ.

Both documents are walked from their roots together.  Parts that are equal drop out at
once; a pair of objects or arrays that differs is replaced by its differing members.
What can't be taken apart further is a change.  Every step is a lateral explode, so
nothing is shuffled, and only what differs is ever expanded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wicketry.functions.json import as_array, as_object, vget, worked_out_once
from wicketry.operators.jsonpaths import LEVELS_PER_PLAN, member_path, nesting
from wicketry.session import cut_lineage


def _node(path: Column, old: Column, new: Column) -> Column:
    return F.struct(path.alias("path"), old.alias("old"), new.alias("new"))


def _differs(node: Column) -> Column:
    """Whether both sides are different JSON values; 1 and 1.0 are one value, NULL is no value."""
    old, new = node["old"], node["new"]
    number = lambda v: F.when(~F.schema_of_variant(v).isin("STRING", "BOOLEAN", "VOID"), vget(v, "$", "decimal(38,10)"))
    same_number = F.coalesce(number(old) == number(new), F.lit(False)) & F.coalesce(
        vget(old, "$", "double") == vget(new, "$", "double"), F.lit(False))
    return ~F.to_json(old).eqNullSafe(F.to_json(new)) & ~same_number


def _members(node: Column) -> Column:
    """The differing members of two objects or two arrays; any other pair as it is."""
    parts = F.struct(*[read(node[side]).alias(f"{side}_{kind}") for side in ("old", "new")
                       for kind, read in (("object", as_object), ("array", as_array))])
    return worked_out_once(parts, lambda p: _differing_members(node, p))


def _differing_members(node: Column, parts: Column) -> Column:
    path = node["path"]
    old_object, new_object, old_array, new_array = [
        parts[c] for c in ("old_object", "new_object", "old_array", "new_array")]
    by_key = F.transform(F.array_union(F.map_keys(old_object), F.map_keys(new_object)),
                         lambda k: _node(member_path(path, k), F.try_element_at(old_object, k), F.try_element_at(new_object, k)))
    by_place = F.transform(F.sequence(F.lit(0), F.greatest(F.size(old_array), F.size(new_array)) - 1),
                           lambda i: _node(F.concat(path, F.lit("["), i.cast("string"), F.lit("]")),
                                           F.get(old_array, i), F.get(new_array, i)))
    return (F.when(old_object.isNotNull() & new_object.isNotNull(), F.filter(by_key, _differs))
            .when(old_array.isNotNull() & new_array.isNotNull(), F.filter(by_place, _differs))
            .otherwise(F.array(node)))


def changed_parts(pairs: DataFrame, roots: dict[str, tuple[str, str]], keep: list[str]) -> DataFrame:
    """One row per smallest difference: ``keep``, ``path``, ``change``, ``old_value`` and ``new_value``.

    ``roots`` names each root's path and its VARIANT columns for the old and the new
    document.  ``change`` is 'added', 'removed' or 'changed'; the values are JSON
    text, NULL on the side that has nothing there.  Equal documents give no row.
    """
    sides = [c for old_new in roots.values() for c in old_new]
    deepest = pairs.select(F.max(F.greatest(F.lit(0), *[F.coalesce(nesting(F.col(c)), F.lit(0)) for c in sides]))).first()[0] or 0
    start = F.array(*[_node(F.lit(path), F.col(old), F.col(new)) for path, (old, new) in roots.items()])
    walked = pairs.select(*keep, F.explode(F.filter(start, _differs)).alias("_n"))
    for level in range(1, deepest + 1):
        walked = walked.select(*keep, F.explode(_members(F.col("_n"))).alias("_n"))
        if level % LEVELS_PER_PLAN == 0:
            walked = cut_lineage(walked)
    old, new = F.col("_n.old"), F.col("_n.new")
    return walked.select(*keep, F.col("_n.path").alias("path"),
                         F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed").alias("change"),
                         F.to_json(old).alias("old_value"), F.to_json(new).alias("new_value"))
