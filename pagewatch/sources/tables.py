"""Reading the landed tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagewatch.session import prepare


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table `name` under `root` (a `name.parquet` file or folder)."""
    prepare(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stream_table(spark: SparkSession, root: str, name: str, **options: str) -> DataFrame:
    """A streaming read of table `name` under `root`, as new files arrive.

    A table that is a folder of part files is watched itself. One that is a
    single `name.parquet` file lies beside other tables, so their folder is
    watched with a file-name filter. The schema comes from the table.
    """
    prepare(spark)
    reader = spark.readStream.schema(read_table(spark, root, name).schema)
    for key, value in options.items():
        reader = reader.option(key, value)
    table = spark._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{name}.parquet")
    if table.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(table).isDirectory():
        return reader.parquet(table.toString())
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root.rstrip("/"))
