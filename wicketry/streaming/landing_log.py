"""Incremental loading of the landing area with Structured Streaming.

Both landing tables are read as file streams.  Each micro-batch is parsed
and classified by the raw-load rules and appended to a durable landing log
(one Parquet folder per batch id, overwritten if a batch is replayed after a
failure, so every batch commits exactly once).  Progress is kept in the
streaming checkpoint, so a restart resumes after the last committed batch.

Views over the log give the raw table (current version of each path, each
record once), the rejects and the hourly landing volume.  A newer version
of a path supersedes all documents of older versions in the views; an older
or repeated version adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wicketry.functions.json import strip_bom
from wicketry.session import apply_recommended_conf
from wicketry.sources import landing, rawload
from wicketry.sources.rawload import LINEAGE

FILE_SCHEMA = "file_path string, size_bytes bigint, last_modified timestamp, content string"
LINE_SCHEMA = "file_path string, line_number bigint, last_modified timestamp, line string"


def landing_stream(spark: SparkSession, source_dir: str, table: str, schema: str,
                   files_per_trigger: int | None = None):
    """A file stream over one landing table (a Parquet file or folder of that name).

    A folder ``<table>.parquet`` is streamed file by file as files land in
    it; a single file of that name is picked out of ``source_dir``.
    """
    apply_recommended_conf(spark)
    # Backfills may carry old file times; by default files older than a week are skipped.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    path = f"{source_dir.rstrip('/')}/{table}.parquet"
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(source_dir)


def _log(state_dir: str, part: str) -> str:
    return f"{state_dir.rstrip('/')}/log/{part}"


def _write_files_batch(state_dir: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        versions = batch.dropDuplicates(["file_path", "last_modified"])
        versions.select("file_path", "last_modified", "size_bytes").write.mode("overwrite").parquet(
            f"{_log(state_dir, 'file_versions')}/batch={batch_id}")
        recs = rawload.classify(rawload.file_records(versions, current_only=False))
        recs.select(*LINEAGE, "reason", "doc").write.mode("overwrite").parquet(
            f"{_log(state_dir, 'file_records')}/batch={batch_id}")
    return handle


def _write_lines_batch(state_dir: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        text = strip_bom(F.col("line"))
        cols = ["file_path", "line_number", "last_modified", "line_bytes", "_ha", "_hb", "blank"]
        staged = batch.select(
            "file_path", "line_number", "last_modified",
            (F.octet_length("line") + 1).cast("bigint").alias("line_bytes"),
            F.xxhash64("line_number", "line").cast("decimal(20,0)").alias("_ha"),
            F.hash("line", "line_number").cast("decimal(20,0)").alias("_hb"),
            rawload.is_blank(text).alias("blank"), text.alias("_text"))
        parsed = rawload.parse_once(staged, F.col("_text"), cols)
        parsed = parsed.withColumn("parsed", F.col("doc").isNotNull())
        parsed = rawload.classify(parsed).withColumn(
            "reason", F.when(~F.col("blank"), F.col("reason")))
        parsed.drop("parsed").write.mode("overwrite").parquet(
            f"{_log(state_dir, 'lines')}/batch={batch_id}")
    return handle


def ingest(spark: SparkSession, source_dir: str, state_dir: str, files_per_trigger: int | None = None) -> None:
    """Load every landed row not yet in the log, then stop (``availableNow``)."""
    jobs = [
        (landing.MATCH_FILES, FILE_SCHEMA, _write_files_batch(state_dir)),
        (landing.MATCH_LINES, LINE_SCHEMA, _write_lines_batch(state_dir)),
    ]
    for table, schema, handler in jobs:
        q = (landing_stream(spark, source_dir, table, schema, files_per_trigger)
             .writeStream.foreachBatch(handler)
             .option("checkpointLocation", f"{state_dir.rstrip('/')}/progress/{table}")
             .trigger(availableNow=True).start())
        q.awaitTermination()


def read_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A logged table, or an empty one before anything was logged."""
    try:
        return spark.read.parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise


_FILE_RECORDS = ("stg_file_name string, stg_file_row_number bigint, stg_file_hashkey string, "
                 "stg_modified_ts timestamp, reason string, doc variant, batch int")
_FILE_VERSIONS = "file_path string, last_modified timestamp, size_bytes bigint, batch int"
_LINES = ("file_path string, line_number bigint, last_modified timestamp, line_bytes bigint, "
          "_ha decimal(20,0), _hb decimal(20,0), blank boolean, doc variant, reason string, batch int")


def logged_records(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every record of the current file versions and loaded lines, once, classified."""
    frec = read_log(spark, _log(state_dir, "file_records"), _FILE_RECORDS)
    versions = read_log(spark, _log(state_dir, "file_versions"), _FILE_VERSIONS)
    newest = versions.groupBy(F.col("file_path").alias("stg_file_name")).agg(
        F.max("last_modified").alias("stg_modified_ts"))
    current = frec.join(newest, ["stg_file_name", "stg_modified_ts"], "left_semi").dropDuplicates(
        ["stg_file_name", "stg_file_row_number"]).drop("batch")
    lines = read_log(spark, _log(state_dir, "lines"), _LINES).dropDuplicates(["file_path", "line_number"])
    key = lines.groupBy("file_path").agg(
        F.sum("_ha").alias("_a"), F.sum("_hb").alias("_b"), F.count(F.lit(1)).alias("_n"))
    key = key.select(F.col("file_path").alias("stg_file_name"), F.sha2(F.concat_ws(
        ":", F.col("_a").cast("string"), F.col("_b").cast("string"), F.col("_n").cast("string")), 256
    ).alias("stg_file_hashkey"))
    line_recs = lines.where(~F.col("blank")).select(
        F.col("file_path").alias("stg_file_name"), F.col("line_number").alias("stg_file_row_number"),
        F.col("last_modified").alias("stg_modified_ts"), "reason", "doc").join(key, "stg_file_name")
    return current.unionByName(line_recs.select(*LINEAGE, "reason", "doc"))


def raw_from_log(spark: SparkSession, state_dir: str) -> DataFrame:
    return rawload.accepted_documents(logged_records(spark, state_dir))


def rejects_from_log(spark: SparkSession, state_dir: str) -> DataFrame:
    return rawload.rejected_records(logged_records(spark, state_dir))


def volume_by_hour(spark: SparkSession, state_dir: str) -> DataFrame:
    """Per landing hour and source: file versions, documents, rejects and bytes.

    Every version counts (not only the current one); repeated rows once.
    """
    versions = read_log(spark, _log(state_dir, "file_versions"), _FILE_VERSIONS).dropDuplicates(
        ["file_path", "last_modified"])
    fv = versions.groupBy(F.date_trunc("hour", F.col("last_modified")).alias("window_start")).agg(
        F.count(F.lit(1)).alias("files"), F.sum("size_bytes").alias("bytes"))
    frec = read_log(spark, _log(state_dir, "file_records"), _FILE_RECORDS).dropDuplicates(
        ["stg_file_name", "stg_modified_ts", "stg_file_row_number"])
    fr = frec.groupBy(F.date_trunc("hour", F.col("stg_modified_ts")).alias("window_start")).agg(
        F.count_if(F.col("reason").isNull()).alias("documents"),
        F.count_if(F.col("reason").isNotNull()).alias("rejects"))
    files = fv.join(fr, "window_start", "left").withColumn("source", F.lit(landing.MATCH_FILES))
    lines = read_log(spark, _log(state_dir, "lines"), _LINES).dropDuplicates(["file_path", "line_number"])
    lv = lines.groupBy(F.date_trunc("hour", F.col("last_modified")).alias("window_start")).agg(
        F.count_distinct("file_path", "last_modified").alias("files"),
        F.sum("line_bytes").alias("bytes"),
        F.count_if(~F.col("blank") & F.col("reason").isNull()).alias("documents"),
        F.count_if(~F.col("blank") & F.col("reason").isNotNull()).alias("rejects"),
    ).withColumn("source", F.lit(landing.MATCH_LINES))
    cols = ["window_start", "source", "files", "documents", "rejects", "bytes"]
    out = files.select(*cols).unionByName(lv.select(*cols))
    return out.select("window_start", "source", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                                   for c in ["files", "documents", "rejects", "bytes"]])
