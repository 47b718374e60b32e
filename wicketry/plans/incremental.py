"""Batch-by-batch maintenance of the latest-match table and the dimensions.

Landed rows arrive in batches (any split by landing time).  Plain Parquet has
no MERGE, so the stored tables are partitioned into hash buckets of the match
key and each batch rewrites only the buckets it touches, with dynamic
partition overwrite, after materialising the new bucket contents.  Applying
a batch twice leaves the tables unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from wicketry.functions.json import text_leaf
from wicketry.operators.keys import append_members
from wicketry.plans import clean, corrected, star
from wicketry.session import apply_recommended_conf, cut_lineage, staged_table
from wicketry.sources import rawload

BUCKETS = 64
MATCH = ["match_type", "match_type_number"]
UPSERT_COLUMNS = ["match_type", "match_type_number", "revision", "event_date", "winner",
                  "stg_file_name", "stg_file_row_number", "stg_modified_ts"]


def _bucket() -> F.Column:
    return F.pmod(F.xxhash64(*MATCH), F.lit(BUCKETS)).cast("int")


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def _overwrite_buckets(df: DataFrame, touched: DataFrame, path: str) -> None:
    """Replace the ``touched`` buckets by the rows of ``df``.

    Each also gets a row of nulls: without any row, a bucket that lost all its
    matches would keep its old ones.  Readers skip the rows without a match.
    """
    (df.unionByName(touched.select("bucket"), allowMissingColumns=True)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(path))


def batch_documents(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Accepted documents of one batch with their match key and source layout."""
    fdocs = rawload.accepted_documents(rawload.classify(rawload.file_records(files))).withColumn(
        "source", F.lit("files"))
    ldocs = rawload.accepted_documents(rawload.classify(rawload.line_records(lines))).withColumn(
        "source", F.lit("lines"))
    docs = fdocs.unionByName(ldocs)
    keyed = docs.select("*", clean.match_number().alias("match_type_number"),
                        text_leaf("info", "$.match_type").alias("match_type"))
    return keyed.where(F.col("match_type").isNotNull() & F.col("match_type_number").isNotNull()).withColumn(
        "bucket", _bucket())


def apply_match_batch(spark: SparkSession, state_dir: str, files: DataFrame, lines: DataFrame) -> None:
    """Merge one batch into the stored documents, latest matches and their children."""
    apply_recommended_conf(spark)
    docs_path, latest_path = f"{state_dir}/documents", f"{state_dir}/latest"
    # Every version of a file counts, also one that holds no document any more.
    files.select(F.col("file_path").alias("stg_file_name"), F.col("last_modified").alias("_newest")).distinct(
        ).write.mode("append").parquet(f"{state_dir}/versions")
    versions = _read_or_none(spark, f"{state_dir}/versions")
    # Read for the touched buckets and for the merge: parsed once.
    incoming = cut_lineage(batch_documents(files, lines))
    stored = _read_or_none(spark, docs_path)
    stored = incoming.limit(0) if stored is None else stored.where(F.col("match_type").isNotNull())
    if versions is not None:
        newest = versions.groupBy("stg_file_name").agg(F.max("_newest").alias("_newest"))
        is_old = (F.col("source") == "files") & (F.col("stg_modified_ts") < F.col("_newest"))
        marked = lambda df: df.join(newest, "stg_file_name", "left").withColumn("_old", F.coalesce(is_old, F.lit(False)))
        incoming = marked(incoming).where(~F.col("_old")).drop("_old", "_newest")
        stored = marked(stored).drop("_newest")
    else:
        stored = stored.withColumn("_old", F.lit(False))
    touched = incoming.select("bucket").unionByName(stored.where("_old").select("bucket")).distinct().checkpoint(eager=True)
    merged = stored.where(~F.col("_old")).drop("_old").unionByName(incoming).join(touched, "bucket", "left_semi")
    merged = merged.dropDuplicates(["stg_file_name", "stg_file_row_number", "stg_modified_ts"]).checkpoint(eager=True)
    _overwrite_buckets(merged, touched, docs_path)

    # The winning documents are chosen once, for the headers and both child tables.
    latest_raw = cut_lineage(corrected.latest_documents(merged.select(*rawload.RAW_COLUMNS)))
    latest = corrected.match_detail_latest(latest_raw).withColumn("bucket", _bucket())
    _overwrite_buckets(latest, touched, latest_path)
    balls = corrected.delivery_clean_corrected(corrected.corrected_balls(latest_raw)).withColumn(
        "bucket", _bucket())
    _overwrite_buckets(balls, touched, f"{state_dir}/deliveries")
    players = clean.player_clean(latest_raw.drop(*MATCH)).join(
        latest.select("stg_file_name", "stg_file_row_number", "match_type"), ["stg_file_name", "stg_file_row_number"]
    ).withColumn("bucket", _bucket())
    _overwrite_buckets(players, touched, f"{state_dir}/players")


def stored_latest(spark: SparkSession, state_dir: str) -> DataFrame:
    return spark.read.parquet(f"{state_dir}/latest").where(F.col("match_type").isNotNull()).select(*UPSERT_COLUMNS)


def landing_batches(files: DataFrame, lines: DataFrame, cuts: list) -> list[tuple[DataFrame, DataFrame]]:
    """Split both landing tables by landing time at the given cut points."""
    bounds = [None, *cuts, None]
    out = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        def window(df: DataFrame) -> DataFrame:
            cond = F.lit(True)
            if lo is not None:
                cond = cond & (F.col("last_modified") >= F.lit(lo))
            if hi is not None:
                cond = cond & (F.col("last_modified") < F.lit(hi))
            return df.where(cond)
        out.append((window(files), window(lines)))
    return out


def landing_cuts(files: DataFrame, lines: DataFrame, batches: int) -> list:
    """Landing-time cut points giving ``batches`` batches of similar size."""
    ts = files.select("last_modified").unionByName(lines.select("last_modified")).select(
        F.unix_micros("last_modified").alias("t"))
    probs = [i / batches for i in range(1, batches)]
    qs = ts.approxQuantile("t", probs, 0.001) if probs else []
    import datetime as dt
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return sorted({epoch + dt.timedelta(microseconds=int(q)) for q in qs})


# -- dimensions grown batch by batch -------------------------------------------

DIMENSIONS = {
    "team_dim": (["team_name"], "team_id"),
    "player_dim": (["team_id", "player_name"], "player_id"),
    "venue_dim": (["venue_name", "city"], "venue_id"),
    "match_type_dim": (["match_type"], "match_type_id"),
    "referee_dim": (["referee_name", "referee_type"], "referee_id"),
}


def _grow(spark: SparkSession, path: str, candidates: DataFrame, key: list[str], id_col: str) -> DataFrame:
    stored = _read_or_none(spark, path)
    if stored is None:
        stored = spark.createDataFrame([], candidates.select(*key).schema.add(id_col, LongType()))
    new = append_members(stored, candidates, key, id_col)
    new = new.checkpoint(eager=True)
    new.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def apply_dimension_batch(spark: SparkSession, state_dir: str, files: DataFrame, lines: DataFrame) -> None:
    """Append the batch's new dimension members with ids above the current ones.

    Every version of a file counts, so members do not depend on whether a file
    and its rewrite came in one batch or in two.
    """
    apply_recommended_conf(spark)
    records = rawload.classify(
        rawload.file_records(files, current_only=False).unionByName(rawload.line_records(lines)))
    # Every dimension reads the documents' headers: parsed once, without the innings.
    raw = staged_table(rawload.accepted_documents(records).drop("innings"), "batch-headers")
    matches = clean.match_detail_clean(raw)
    teams = _grow(spark, f"{state_dir}/team_dim", star.team_names(matches), ["team_name"], "team_id")
    players = clean.player_clean(raw).select("country", "player_name").distinct().join(
        teams.select(F.col("team_name").alias("country"), "team_id"), "country").select("team_id", "player_name")
    _grow(spark, f"{state_dir}/player_dim", players, ["team_id", "player_name"], "player_id")
    venues = matches.where(F.col("venue").isNotNull()).select(
        F.col("venue").alias("venue_name"), F.coalesce("city", F.lit("NA")).alias("city"))
    _grow(spark, f"{state_dir}/venue_dim", venues, ["venue_name", "city"], "venue_id")
    types = matches.where(F.col("match_type").isNotNull()).select("match_type")
    _grow(spark, f"{state_dir}/match_type_dim", types, ["match_type"], "match_type_id")
    people = clean.officials_long(clean.match_officials(raw).where(F.col("match_type_number").isNotNull()), keep=[])
    refs = people.select(F.col("official_name").alias("referee_name"), F.col("role").alias("referee_type"))
    _grow(spark, f"{state_dir}/referee_dim", refs, ["referee_name", "referee_type"], "referee_id")


def dimension_members(spark: SparkSession, state_dir: str) -> DataFrame:
    """All stored members as (dimension, natural key joined by tabs, surrogate id)."""
    parts = []
    for name, (key, id_col) in DIMENSIONS.items():
        d = spark.read.parquet(f"{state_dir}/{name}")
        parts.append(d.select(F.lit(name).alias("dimension"),
                              F.concat_ws("\t", *[F.col(k).cast("string") for k in key]).alias("natural_key"),
                              F.col(id_col).alias("surrogate_id")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
