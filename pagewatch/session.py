"""Session settings the jobs rely on, and the shared folder for job output.

Every job computes in UTC: event times are instants and report hours are
UTC hours. `prepare` pins the session time zone and turns on adaptive
execution; it is idempotent and cheap, so readers call it on every load.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Persisted tables follow their size too; else each read of one runs a task for every shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # A JSON object that repeats a key is read like any other; its last value counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Pin UTC and adaptive execution on an existing session."""
    for key, value in _SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def local_session(app_name: str = "pagewatch", cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session for development and tests, with the UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in _SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return prepare(spark)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names, set up for `DataFrame.checkpoint`.

    The folder comes from `spark.checkpoint.dir` (or a directory already set on
    the context). Only a local-mode session without one gets a fresh
    temporary folder; a cluster session without one is an error, because a
    machine-local folder does not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running pagewatch jobs")
        configured = tempfile.mkdtemp(prefix="pagewatch-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc._jsc.sc().getCheckpointDir().get()


def job_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the shared checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark).rstrip('/')}/pagewatch-jobs/{name}-{uuid.uuid4().hex[:12]}"


# Folders that `stored` made in this process.
_intermediate: list[str] = []


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written once to the shared folder and read back.

    Cuts the lineage without computing the rows twice, and gives the planner
    the true size of what it reads next. The folder stays, since results may
    still read it; `discard_intermediate` removes it once they are written.
    """
    folder = job_folder(df.sparkSession, name)
    _intermediate.append(folder)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def discard_intermediate(spark: SparkSession) -> int:
    """Delete the tables that jobs of this process stored on the way; returns how many.

    Call it when the results are written: DataFrames returned before can no
    longer be computed. Views, reports and other output of jobs stay.
    """
    count = len(_intermediate)
    while _intermediate:
        path = spark._jvm.org.apache.hadoop.fs.Path(_intermediate.pop())
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
    return count
