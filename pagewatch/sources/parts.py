"""Stored tables made of parts: one folder per write, so that many small writes stay cheap.

A table is a folder of parts, `part=<number>-<write>/`. `<write>` names the
write for good (a stream's query and its batch, say): when the same write runs
again, after a crash or a restart, it replaces its own part; any other write
adds one with a higher number. Two streams, or one that starts over with a new
checkpoint, therefore never touch each other's parts.

A part split by key holds its rows in `of=<n>/bucket=<hash of the key modulo n>`.
`n` is a power of two that follows the part's own size, so a small write is one
file and a large one has many buckets. Since `n` divides `MAX_BUCKETS`, one
hash of a key names its bucket in every part, and reads for known keys open no
other.

The parts in use are those that are complete (`_SUCCESS`) and not listed in
`_retired`. Retired folders stay until the owner of the table deletes them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAX_BUCKETS = 4096
ROWS_PER_BUCKET = 1_000_000


def _path(spark: SparkSession, path: str):
    """A path and its file system."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when `path` exists on its file system."""
    hadoop_path, fs = _path(spark, path)
    return fs.exists(hadoop_path)


def _names(spark: SparkSession, pattern: str, level: int = 0) -> list[str]:
    """The names matching a glob, or those of the folders `level` above the matches."""
    hadoop_path, fs = _path(spark, pattern)
    found = []
    for status in fs.globStatus(hadoop_path) or []:
        path = status.getPath()
        for _ in range(level):
            path = path.getParent()
        found.append(path.getName())
    return found


def number_of(part: str) -> int:
    """The place of a part among the writes of its table."""
    return int(part.split("-")[0])


def live_parts(spark: SparkSession, folder: str) -> list[str]:
    """The complete parts in use, oldest first."""
    complete = {name.removeprefix("part=") for name in _names(spark, f"{folder}/part=*/_SUCCESS", level=1)}
    return sorted(complete - set(_names(spark, f"{folder}/_retired/*")), key=number_of)


def part_for(spark: SparkSession, folder: str, write: str) -> str:
    """The part that `write` made when it ran before, complete or not, or a new one after all others."""
    parts = [name.removeprefix("part=") for name in _names(spark, f"{folder}/part=*")]
    mine = [part for part in parts if part.split("-", 1)[1] == write]
    return mine[0] if mine else f"{max(map(number_of, parts), default=0) + 1}-{write}"


def retire(spark: SparkSession, folder: str, parts: Sequence[str]) -> None:
    """Take parts out of use; readers that start later skip them."""
    for part in parts:
        hadoop_path, fs = _path(spark, f"{folder}/_retired/{part}")
        fs.create(hadoop_path, True).close()


def bucket_count(rows: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    """The power of two that gives buckets of at most about `rows_per_bucket` rows."""
    return min(MAX_BUCKETS, 1 << max(0, (rows - 1) // rows_per_bucket).bit_length())


def _slot(columns: Sequence[str | Column], buckets: int | Column) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(buckets)).cast("int")


def write_part(
    rows: DataFrame, folder: str, write: str, bucket_by: Sequence[str] = (), buckets: int = 1, date: str | None = None
) -> str:
    """Write (or replace) the part of `write`; returns its name.

    Rows are split by `bucket_by` into `buckets`, or by the date column `date`.
    They are gathered by it first, so that the number of files follows the
    amount of data; what is large stays split.
    """
    part = part_for(rows.sparkSession, folder, write)
    split = []
    if bucket_by:
        rows = rows.withColumn("of", F.lit(buckets)).withColumn("bucket", _slot(bucket_by, buckets))
        split = ["of", "bucket"]
    elif date:
        split = [date]
    if date or buckets > 1:
        rows = rows.hint("rebalance", F.col(split[-1]))
    writer = rows.write.mode("overwrite")
    (writer.partitionBy(*split) if split else writer).parquet(f"{folder}/part={part}")
    return part


def read_parts(
    spark: SparkSession, folder: str, schema: T.StructType, bucket_by: Sequence[str] = (), date: str | None = None,
    before: str | None = None,
) -> DataFrame:
    """The rows of the parts in use, with their `part` and what they are split by.

    `before` leaves out the part of that write and all later ones, which is
    what a repeated write must see to come to the same result.
    """
    schema = T.StructType(list(schema.fields)).add("part", T.StringType())
    if bucket_by:
        schema = schema.add("of", T.IntegerType()).add("bucket", T.IntegerType())
    elif date:
        schema = schema.add(date, T.DateType())
    parts = live_parts(spark, folder)
    if before is not None:
        own = number_of(part_for(spark, folder, before))
        parts = [part for part in parts if number_of(part) < own]
    if not parts:
        return spark.createDataFrame([], schema)
    return spark.read.option("basePath", folder).schema(schema).parquet(*[f"{folder}/part={part}" for part in parts])


def in_bucket_of(*key: Column) -> Column:
    """True in the buckets that hold `key` (literals): partitions outside them are never opened."""
    return F.col("bucket") == _slot(key, F.col("of"))


def in_buckets_of(keys: DataFrame, columns: Sequence[str]) -> Column:
    """True in the buckets that hold any key of `keys`; at most `MAX_BUCKETS` numbers come to the driver."""
    slots = keys.agg(F.collect_set(_slot(columns, MAX_BUCKETS))).first()[0]
    return F.exists(F.lit(slots).cast("array<int>"), lambda slot: slot % F.col("of") == F.col("bucket"))


def write_name(spark: SparkSession, batch_id: int) -> str:
    """The name of a micro-batch's write: the same when it is repeated, and no other stream's.

    Spark keeps a query's id in its checkpoint. Outside a stream the name is
    `batch-<id>`.
    """
    query = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    return f"{query or 'batch'}-{batch_id}"
