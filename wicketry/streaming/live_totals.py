"""Live team totals: a stream that keeps each match's winning document current.

Landed documents are reduced, without any shuffle, to one small row each: match
key, version and runs and wickets per innings.  Every micro-batch appends its
rows and the file versions that it saw to a log; a replayed batch overwrites its
own part.  The totals are read from the log: superseded versions and repeated
rows drop out, the winner of each match is chosen, and its innings are summed.
They equal a batch run over everything landed so far, also where a newer version
of a file lost its document or now holds another match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wicketry.functions.json import as_array, int_leaf, text_leaf
from wicketry.operators.latest import latest_per_key, nulls_lowest
from wicketry.sources import landing, rawload
from wicketry.streaming.landing_log import FILE_SCHEMA, LINE_SCHEMA, landing_stream, read_log

_DOCUMENTS = ("match_type string, match_type_number bigint, revision bigint, stg_modified_ts timestamp, "
              "stg_file_name string, stg_file_row_number bigint, "
              "innings array<struct<team_name: string, runs: bigint, wickets: bigint, balls: bigint>>, batch int")
_VERSIONS = "stg_file_name string, stg_modified_ts timestamp, batch int"


def _counted_wickets(delivery):
    """Wickets on one delivery that count against the side ('retired hurt' does not)."""
    return F.size(F.filter(
        F.coalesce(as_array(delivery, "$.wickets"), F.array().cast("array<variant>")),
        lambda w: F.coalesce(text_leaf(w, "$.kind") != F.lit("retired hurt"), F.lit(True))))


def document_totals(records: DataFrame) -> DataFrame:
    """Accepted documents that name a match, one row each, with their innings totals."""
    none = F.array().cast("array<variant>")

    def innings(one):
        balls = F.flatten(F.transform(F.coalesce(as_array(one, "$.overs"), none),
                                      lambda over: F.coalesce(as_array(over, "$.deliveries"), none)))
        total = lambda value: F.aggregate(balls, F.lit(0).cast("bigint"), lambda sum_, ball: sum_ + value(ball))
        return F.struct(
            text_leaf(one, "$.team").alias("team_name"),
            total(lambda ball: F.coalesce(int_leaf(ball, "$.runs.total"), F.lit(0)).cast("bigint")).alias("runs"),
            total(lambda ball: _counted_wickets(ball).cast("bigint")).alias("wickets"),
            F.size(balls).cast("bigint").alias("balls"))

    return rawload.accepted_documents(records).select(
        text_leaf("info", "$.match_type").alias("match_type"),
        int_leaf("info", "$.match_type_number").cast("bigint").alias("match_type_number"),
        int_leaf("meta", "$.revision").cast("bigint").alias("revision"),
        "stg_modified_ts", "stg_file_name", F.col("stg_file_row_number").cast("bigint").alias("stg_file_row_number"),
        F.transform(F.coalesce(as_array("innings"), none), innings).alias("innings"),
    ).where(F.col("match_type").isNotNull() & F.col("match_type_number").isNotNull())


def _log_files(log: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        versions = batch.dropDuplicates(["file_path", "last_modified"])
        versions.select(F.col("file_path").alias("stg_file_name"), F.col("last_modified").alias("stg_modified_ts")
                        ).write.mode("overwrite").parquet(f"{log}/versions/batch={batch_id}")
        records = rawload.classify(rawload.file_records(versions, current_only=False))
        document_totals(records).write.mode("overwrite").parquet(f"{log}/files/batch={batch_id}")
    return handle


def _log_lines(log: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = rawload.parse_lines(batch).select(
            "stg_file_name", "stg_file_row_number", F.lit(None).cast("string").alias("stg_file_hashkey"),
            "stg_modified_ts", F.col("doc").isNotNull().alias("parsed"), "doc")
        document_totals(rawload.classify(parsed)).write.mode("overwrite").parquet(f"{log}/lines/batch={batch_id}")
    return handle


def run_live_totals(spark: SparkSession, source_dir: str, state_dir: str,
                    files_per_trigger: int | None = None) -> str:
    """Process every landed row not yet seen; return the path of the totals log."""
    state = state_dir.rstrip("/")
    log = f"{state}/live_team_totals"
    for table, schema, handler in ((landing.MATCH_FILES, FILE_SCHEMA, _log_files(log)),
                                   (landing.MATCH_LINES, LINE_SCHEMA, _log_lines(log))):
        query = (landing_stream(spark, source_dir, table, schema, files_per_trigger)
                 .writeStream.foreachBatch(handler)
                 .option("checkpointLocation", f"{state}/progress/live_team_totals_{table}")
                 .trigger(availableNow=True).start())
        query.awaitTermination()
    return log


def live_totals_table(spark: SparkSession, log: str) -> DataFrame:
    """Runs and wickets per match and team of the winning documents."""
    newest = read_log(spark, f"{log}/versions", _VERSIONS).groupBy("stg_file_name").agg(
        F.max("stg_modified_ts").alias("stg_modified_ts"))
    files = read_log(spark, f"{log}/files", _DOCUMENTS).join(newest, ["stg_file_name", "stg_modified_ts"], "left_semi")
    documents = files.unionByName(read_log(spark, f"{log}/lines", _DOCUMENTS))
    order = [*nulls_lowest(F.col("revision")), "stg_modified_ts", "stg_file_name", "stg_file_row_number"]
    winners = latest_per_key(documents, ["match_type", "match_type_number"], order, ["revision", "innings"])
    one = winners.select("match_type", "match_type_number", "revision", F.explode("innings").alias("i"))
    return one.where(F.col("i.team_name").isNotNull() & (F.col("i.balls") > 0)).groupBy(
        "match_type", "match_type_number", F.col("i.team_name").alias("team_name")).agg(
        F.sum("i.runs").alias("runs"), F.sum("i.wickets").alias("wickets"), F.first("revision").alias("revision"))
