"""Batting milestones as match documents stream in.

Each document's fifties, hundreds and further multiples of 50 are read off its innings
without a shuffle.  The stream remembers every milestone that it announced, by
match, innings, batter and score; a repeat or a revision that shows it again adds
nothing.  That memory is part of the stream's progress and is written together with the
announcements, so a restart neither repeats nor loses one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wicketry.functions.json import as_array, as_object, int_leaf, text_leaf
from wicketry.plans import clean
from wicketry.session import apply_recommended_conf
from wicketry.sources import landing, rawload
from wicketry.streaming.landing_log import FILE_SCHEMA, LINE_SCHEMA, landing_stream, read_log

STEP = 50
MILESTONE = ["match_type", "match_type_number", "innings_number", "batter", "milestone"]
_SCHEMA = ("match_type string, match_type_number bigint, innings_number bigint, batter string, milestone bigint, "
           "team_name string, balls_faced bigint")


def _reached(balls: Column, batter: Column) -> Column:
    """The milestones of one batter of an innings, each with the balls faced until then."""
    zero = F.lit(0).cast("bigint")
    start = F.struct(zero.alias("score"), zero.alias("faced"), F.array().cast("array<struct<milestone:bigint,balls_faced:bigint>>").alias("hits"))

    def face(so_far: Column, ball: Column) -> Column:
        score, faced = so_far["score"] + ball["runs"], so_far["faced"] + ball["faced"]
        # Runs below zero, as dirty counts may be, pass no milestone.
        passed = F.when(F.floor(score / STEP) > F.floor(F.greatest(so_far["score"], zero) / STEP),
                        F.sequence(F.floor(F.greatest(so_far["score"], zero) / STEP) + 1, F.floor(score / STEP))).otherwise(
            F.array().cast("array<bigint>"))
        hits = F.transform(passed, lambda k: F.struct((k * STEP).cast("bigint").alias("milestone"), faced.alias("balls_faced")))
        return F.struct(score.alias("score"), faced.alias("faced"), F.concat(so_far["hits"], hits).alias("hits"))

    return F.aggregate(F.filter(balls, lambda b: b["batter"] == batter), start, face, lambda end: end["hits"])


def document_milestones(records: DataFrame) -> DataFrame:
    """Every milestone in the accepted documents that name a match; row by row, so it works on a stream."""
    none = F.array().cast("array<variant>")

    def ball(d: Column) -> Column:
        return F.struct(text_leaf(d, "$.batter").alias("batter"), F.coalesce(int_leaf(d, "$.runs.batter"), F.lit(0)).cast("bigint").alias("runs"),
                        F.when(F.coalesce(F.array_contains(F.map_keys(as_object(d, "$.extras")), "wides"), F.lit(False)), 0)
                        .otherwise(1).cast("bigint").alias("faced"))

    docs = rawload.accepted_documents(records).select(
        text_leaf("info", "$.match_type").alias("match_type"), clean.match_number().alias("match_type_number"),
        F.posexplode(as_array("innings")).alias("_place", "_innings")).where(
        F.col("match_type").isNotNull() & F.col("match_type_number").isNotNull())
    balls = F.transform(F.flatten(F.transform(F.coalesce(as_array("_innings", "$.overs"), none),
                                              lambda over: F.coalesce(as_array(over, "$.deliveries"), none))), ball)
    # A one-element generator, so that the balls are read once and not for every batter.
    innings = docs.select("match_type", "match_type_number", (F.col("_place") + 1).cast("bigint").alias("innings_number"),
                          text_leaf("_innings", "$.team").alias("team_name"), F.explode(F.array(balls)).alias("_balls"))
    batters = F.filter(F.array_distinct(F.col("_balls.batter")), lambda b: b.isNotNull())
    hits = F.flatten(F.transform(batters, lambda b: F.transform(
        _reached(F.col("_balls"), b), lambda hit: F.struct(b.alias("batter"), hit["milestone"].alias("milestone"), hit["balls_faced"].alias("balls_faced")))))
    return innings.select("match_type", "match_type_number", "innings_number", "team_name", F.explode(hits).alias("h")).select(
        "match_type", "match_type_number", "innings_number", "h.batter", "h.milestone", "team_name", "h.balls_faced")


def announce_milestones(spark: SparkSession, source_dir: str, state_dir: str, files_per_trigger: int | None = None) -> None:
    """Announce the milestones of all landed rows not yet read, then stop."""
    apply_recommended_conf(spark)
    state = state_dir.rstrip("/")
    files = rawload.file_records_all_versions(landing_stream(spark, source_dir, landing.MATCH_FILES, FILE_SCHEMA, files_per_trigger))
    lines = rawload.parse_lines(landing_stream(spark, source_dir, landing.MATCH_LINES, LINE_SCHEMA, files_per_trigger)).select(
        "stg_file_name", "stg_file_row_number", F.lit(None).cast("string").alias("stg_file_hashkey"), "stg_modified_ts",
        F.col("doc").isNotNull().alias("parsed"), "doc")
    found = document_milestones(rawload.classify(files.unionByName(lines)))
    query = (found.dropDuplicates(MILESTONE).writeStream.format("parquet").outputMode("append")
             .option("path", f"{state}/milestones").option("checkpointLocation", f"{state}/progress/milestones")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def announced_milestones(spark: SparkSession, state_dir: str) -> DataFrame:
    """All milestones announced so far, each once."""
    return read_log(spark, f"{state_dir.rstrip('/')}/milestones", _SCHEMA)
