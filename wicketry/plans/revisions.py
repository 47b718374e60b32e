"""What each further document of a match changed against the one before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wicketry.functions.json import int_leaf, text_leaf
from wicketry.operators.jsondiff import changed_parts
from wicketry.operators.latest import nulls_lowest
from wicketry.plans import clean
from wicketry.session import staged_table
from wicketry.sources import rawload

MATCH = ["match_type", "match_type_number"]
DOCUMENT = ["stg_file_name", "stg_file_row_number", "stg_modified_ts"]
ROOTS = ["meta", "info", "innings"]


def document_revision_changes(files: DataFrame, lines: DataFrame) -> DataFrame:
    """The smallest parts that differ between consecutive documents of each match.

    Every landed version of a file counts.  Documents are ordered as when the latest
    one is chosen.  They are first compared by a digest of their text, on rows without
    the documents: a match landed very many times is told apart from a changed one
    without moving a document.  Only documents on either side of a change are joined.
    """
    records = rawload.file_records(files, current_only=False).unionByName(rawload.line_records(lines))
    docs = rawload.accepted_documents(rawload.classify(records)).select(
        text_leaf("info", "$.match_type").alias("match_type"), clean.match_number().alias("match_type_number"), *DOCUMENT, *ROOTS
    ).where(F.col("match_type").isNotNull() & F.col("match_type_number").isNotNull())

    text = F.concat_ws("\n", *[F.to_json(c) for c in ROOTS])
    listed = docs.select(*MATCH, *DOCUMENT, int_leaf("meta", "$.revision").alias("revision"), F.sha2(text, 256).alias("digest"))
    order = Window.partitionBy(*MATCH).orderBy(*nulls_lowest(F.col("revision")), "stg_modified_ts", "stg_file_name", "stg_file_row_number")
    before = F.lag(F.struct(*DOCUMENT, "digest")).over(order)
    changed = staged_table(listed.select(*MATCH, F.struct(*DOCUMENT).alias("doc"), "digest", before.alias("before")).where(
        "before.digest <> digest").select(*MATCH, "doc", F.struct(*[F.col("before")[c].alias(c) for c in DOCUMENT]).alias("before")),
        "changed-documents")

    wanted = changed.select("doc").union(changed.select("before")).distinct()
    found = staged_table(docs.select(F.struct(*DOCUMENT).alias("doc"), *ROOTS).join(wanted, "doc", "left_semi"), "compared-documents")
    old = found.select(F.col("doc").alias("before"), *[F.col(r).alias(f"old_{r}") for r in ROOTS])
    pairs = changed.join(found, "doc").join(old, "before").select(*MATCH, "doc.*", *ROOTS, *[f"old_{r}" for r in ROOTS])
    return changed_parts(pairs, {f"$.{r}": (f"old_{r}", r) for r in ROOTS}, [*MATCH, *DOCUMENT])
