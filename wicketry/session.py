"""Session helpers: shared checkpoint folder and recommended settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Rows held in memory at once by each task that reads Parquet.  A row can be a whole
    # match document of some 100 KB; Spark's usual 4096 of them are hundreds of MB.
    "spark.sql.parquet.columnarReaderBatchSize": "128",
    # Shuffled bytes that one task gets.  Match documents shrink to a tenth or less when
    # compressed: Spark's usual 64 MB of them are close to a gigabyte of text in one task.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set runtime options the pipeline relies on (UTC calendar, AQE, skew joins, small read batches and shuffle partitions)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    The folder is the SparkContext's checkpoint directory, which Spark takes
    from ``spark.checkpoint.dir``.  Only when neither is set does this pick
    one: ``_checkpoints`` under the session's warehouse folder
    (``spark.sql.warehouse.dir``), the storage the cluster already shares.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc._jsc.sc().getCheckpointDir().get()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder, for one run's state."""
    import uuid
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the shared checkpoint folder and return it.

    Used where a plan is read twice and must give the same rows both times
    (for example before numbering rows by partition), so a lost executor
    recomputes from the checkpoint rather than from a nondeterministic plan.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


# Bytes that a task gathers before it writes them out, and that a later reader loads at once.
# The usual 128 MB a task are too many where rows are whole match documents; their size is
# looked at after every few rows.
ROW_GROUPS = {"parquet.block.size": str(16 << 20), "parquet.page.size.row.check.min": "10"}


def staged_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into the shared checkpoint folder and read it back.

    Like ``cut_lineage``, but compressed and by column: each later branch reads
    only the columns that it uses.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.options(**ROW_GROUPS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
