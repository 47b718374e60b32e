"""A ledger of scorecard changes: what each landing added to or took from every side.

Totals built on the match fact can follow the landing area by adding up ledger rows.
A revised document takes its old contribution back and adds the new one; a file
rewritten without its match takes everything back.

The state folder keeps one small row per landed document (its sides' scorecards), one
per file version, and the ledger in buckets of the match key.  A batch works out the
ledger again for the matches that it touches and leaves all others alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wicketry.functions.json import as_array, as_object, int_leaf, text_leaf, vget
from wicketry.operators.latest import nulls_lowest
from wicketry.operators.timeline import best_over_time
from wicketry.plans import clean
from wicketry.plans.incremental import MATCH, _bucket, _overwrite_buckets, _read_or_none
from wicketry.session import apply_recommended_conf, cut_lineage
from wicketry.sources import rawload

COUNTS = ["runs", "legal_balls", "wickets", "fours", "sixes"]


def _ball_counts(ball: Column) -> dict[str, Column]:
    """What one delivery adds to its side's scorecard."""
    kinds = F.map_keys(as_object(ball, "$.extras"))
    batter_runs = int_leaf(ball, "$.runs.batter")
    wickets = F.coalesce(as_array(ball, "$.wickets"), F.array().cast("array<variant>"))
    yes = lambda condition: F.coalesce(condition, F.lit(False)).cast("bigint")
    return {
        "runs": F.coalesce(int_leaf(ball, "$.runs.total"), F.lit(0)).cast("bigint"),
        "legal_balls": 1 - yes(F.array_contains(kinds, "wides") | F.array_contains(kinds, "noballs")),
        "wickets": F.size(F.filter(wickets, lambda w: F.coalesce(
            text_leaf(w, "$.kind") != F.lit("retired hurt"), F.lit(True)))).cast("bigint"),
        "fours": yes((batter_runs == 4) & ~F.coalesce(vget(ball, "$.runs.non_boundary", "boolean"), F.lit(False))),
        "sixes": yes(batter_runs == 6),
    }


def document_sides(records: DataFrame) -> DataFrame:
    """One small row per accepted document that names a match: its rank and its sides' scorecards.

    Nothing is shuffled, and innings leave the plan here.
    """
    none = F.array().cast("array<variant>")

    def innings(one: Column) -> Column:
        balls = F.flatten(F.transform(F.coalesce(as_array(one, "$.overs"), none),
                                      lambda over: F.coalesce(as_array(over, "$.deliveries"), none)))
        zero = F.struct(*[F.lit(0).cast("bigint").alias(c) for c in COUNTS])

        def add(sums: Column, ball: Column) -> Column:
            return F.struct(*[(sums[c] + v).alias(c) for c, v in _ball_counts(ball).items()])
        return F.struct(text_leaf(one, "$.team").alias("team_name"), F.aggregate(balls, zero, add).alias("counts"))

    docs = rawload.accepted_documents(records).select(
        text_leaf("info", "$.match_type").alias("match_type"), clean.match_number().alias("match_type_number"),
        int_leaf("meta", "$.revision").alias("revision"), "stg_modified_ts", "stg_file_name", "stg_file_row_number",
        F.filter(F.transform(F.coalesce(as_array("innings"), none), innings),
                 lambda side: side["team_name"].isNotNull()).alias("sides"))
    return docs.where(F.col("match_type").isNotNull() & F.col("match_type_number").isNotNull())


def _changes(documents: DataFrame, versions: DataFrame) -> DataFrame:
    """The ledger of all matches in ``documents``: a file's document counts until the file's next version."""
    following = Window.partitionBy("stg_file_name").orderBy("stg_modified_ts")
    until = versions.distinct().withColumn("until", F.lead("stg_modified_ts").over(following))
    rank = F.struct(*[c.alias(f"r{i}") for i, c in enumerate([
        *nulls_lowest(F.col("revision")), F.col("stg_modified_ts"), F.col("stg_file_name"), F.col("stg_file_row_number")])])
    # Exports have no versions, so their documents stay.
    periods = documents.join(until, ["stg_file_name", "stg_modified_ts"], "left").select(
        *MATCH, F.col("stg_modified_ts").alias("since"), "until", rank.alias("rank"), "sides")
    ruled = best_over_time(periods, MATCH, "since", "until", "rank", "sides")
    before = F.lag("sides").over(Window.partitionBy(*MATCH).orderBy("at"))

    def signed(sides: Column, sign: int) -> Column:
        return F.transform(F.coalesce(sides, F.array().cast(ruled.schema["sides"].dataType)), lambda s: F.struct(
            s["team_name"].alias("team_name"), *[(sign * s["counts"][c]).alias(c) for c in COUNTS]))

    steps = ruled.withColumn("before", before).select(
        *MATCH, F.col("at").alias("changed_at"), F.explode(F.concat(signed(F.col("sides"), 1), signed(F.col("before"), -1))).alias("s"))
    summed = steps.groupBy(*MATCH, F.col("s.team_name").alias("team_name"), "changed_at").agg(
        *[F.sum(f"s.{c}").alias(f"{c}_change") for c in COUNTS])
    return summed.where(" or ".join(f"{c}_change <> 0" for c in COUNTS))


def apply_ledger_batch(spark: SparkSession, state_dir: str, files: DataFrame, lines: DataFrame) -> None:
    """Bring the stored ledger up to date with one batch of landed rows.

    Batches may be any split of the landed rows by landing time and come in any
    order; applying one again changes nothing.
    """
    apply_recommended_conf(spark)
    state = state_dir.rstrip("/")
    landed = files.select(F.col("file_path").alias("stg_file_name"), F.col("last_modified").alias("stg_modified_ts")).distinct()
    parsed = rawload.parse_lines(lines).select(
        "stg_file_name", "stg_file_row_number", F.lit(None).cast("string").alias("stg_file_hashkey"), "stg_modified_ts",
        F.col("doc").isNotNull().alias("parsed"), "doc")
    records = rawload.classify(rawload.file_records(files, current_only=False).unionByName(parsed))
    incoming = cut_lineage(document_sides(records).withColumn("bucket", _bucket()))
    incoming.write.mode("append").partitionBy("bucket").parquet(f"{state}/documents")
    landed.write.mode("append").parquet(f"{state}/versions")

    stored = _read_or_none(spark, f"{state}/documents")
    if stored is None:
        return
    versions = spark.read.parquet(f"{state}/versions")
    # A new version of a file also ends what an earlier one said, so that match is touched too.
    touched = cut_lineage(stored.join(landed, "stg_file_name", "left_semi").select("bucket", *MATCH).union(
        incoming.select("bucket", *MATCH)).distinct())
    documents = stored.join(touched, ["bucket", *MATCH], "left_semi").dropDuplicates(
        ["stg_file_name", "stg_file_row_number", "stg_modified_ts"])
    fresh = _changes(documents.drop("bucket"), versions).withColumn("bucket", _bucket())
    ledger = _read_or_none(spark, f"{state}/ledger")
    buckets = touched.select("bucket").distinct()
    if ledger is not None:
        kept = ledger.where(F.col("match_type").isNotNull()).join(buckets, "bucket", "left_semi").join(
            touched, ["bucket", *MATCH], "left_anti")
        fresh = fresh.unionByName(kept)
    _overwrite_buckets(cut_lineage(fresh), buckets, f"{state}/ledger")


def stored_ledger(spark: SparkSession, state_dir: str) -> DataFrame:
    """One row per match, team and landing time that changed the side's scorecard."""
    ledger = spark.read.parquet(f"{state_dir.rstrip('/')}/ledger").where(F.col("match_type").isNotNull())
    return ledger.select(*MATCH, "team_name", "changed_at", *[f"{c}_change" for c in COUNTS])
