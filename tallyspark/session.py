"""Session helpers: a configured SparkSession and fresh output folders.

Written results and streaming state go below the cluster's shared checkpoint
folder (``spark.checkpoint.dir``), never below a machine-local temporary
folder, so that they survive the loss of an executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

HUGE_METHOD = "spark.sql.codegen.hugeMethodLimit"
MOST_FIELDS = "spark.sql.codegen.maxFields"


def build_session(master: str | None = None, app_name: str = "tallyspark", **conf: str):
    """Create (or get) a session with the settings the analyses assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def keep_code_compiled(spark: SparkSession) -> None:
    """Keep the code that Spark generates small enough for the Java compiler, unless the session has its own limit.

    HotSpot only interprets methods above 8000 bytes, which reading and parsing some fifty columns
    in one generated method exceeds.  Above this limit Spark generates smaller methods instead.
    Below it, a method that only reads or writes fifty columns still takes HotSpot some ten seconds
    to compile, in which it runs slowly, so tables that wide get smaller methods too.
    """
    for name, default, own in ((HUGE_METHOD, "65535", "8000"), (MOST_FIELDS, "100", "40")):
        if spark.conf.get(name) == default:
            spark.conf.set(name, own)


def _ensure_checkpoint_dir(spark: SparkSession, folder: str) -> None:
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{folder}/checkpoints")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Taken from ``spark.checkpoint.dir`` or the context's checkpoint folder.
    A session without either uses its warehouse folder, which executors and
    driver share too.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        _ensure_checkpoint_dir(spark, configured.rstrip("/"))
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    folder = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/tallyspark-work"
    _ensure_checkpoint_dir(spark, folder)
    return folder


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A folder path below the shared folder that no earlier run has used."""
    return f"{shared_dir(spark)}/tallyspark/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write a small intermediate result to the shared checkpoint folder.

    Used for count tables that several branches of one analysis read: the
    rows are computed once, the branches read the written copy, and a lost
    executor does not force the scan of the raw exports to run again.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def by_shuffle(df: DataFrame) -> DataFrame:
    """Mark a table that grows with the answers, as one side of a join: both sides are shuffled.

    Spark guesses the size of such a table from compressed files.  Where the guess is far too
    low, it would gather the whole table on the driver to send it to every worker.
    """
    return df.hint("merge")
