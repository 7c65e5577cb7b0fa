"""Topic records: reading them, decoding payloads and parsing events.

A topic record carries `value` (the UTF-8 JSON of one event), `partition`,
`offset` and the broker `timestamp`. Arrival order is (timestamp, partition,
offset). Payloads are decoded with invalid bytes replaced by U+FFFD and
parsed against the fixed event schema: a payload that is not a JSON object
gives null in every parsed column; a missing field, a JSON null or a value
of the wrong type (a number in quotes included) nulls that column only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagewatch.functions.time import parse_event_time
from pagewatch.operators.ordering import dense_rank_by
from pagewatch.schemas import EVENT, FLAT_PAYLOAD
from pagewatch.session import prepare
from pagewatch.sources.tables import read_table

ARRIVAL_ORDER = ("timestamp", "partition", "offset")
PARSED_COLUMNS = ("domain", "user_id", "user_text", "user_is_bot", "page_id", "page_title", "rev_timestamp")


def read_records(spark: SparkSession, root: str) -> DataFrame:
    """The captured topic records under `root` (batch)."""
    return read_table(spark, root, "feed_messages")


def read_topic(spark: SparkSession, fmt: str = "kafka", path: str | None = None, **options: str) -> DataFrame:
    """A streaming read of the topic from its earliest offset, tolerating lost offsets.

    `fmt="kafka"` takes the usual `kafka.bootstrap.servers` and `subscribe`
    options; a file format (such as `parquet`) reads captured records with
    the same columns from `path`.
    """
    prepare(spark)
    reader = spark.readStream.format(fmt)
    if fmt == "kafka":
        reader = reader.option("startingOffsets", "earliest").option("failOnDataLoss", "false")
    elif path is not None:
        sample = spark.read.format(fmt).load(path)
        reader = reader.schema(sample.schema)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load(path) if path is not None else reader.load()


def payload_text(value: Column) -> Column:
    """The payload decoded as UTF-8, invalid bytes replaced by U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def _any_text(dtype: T.DataType) -> T.DataType:
    """`dtype` with variants in place of text, which the JSON reader fills without conversion."""
    if isinstance(dtype, T.StructType):
        return T.StructType([T.StructField(f.name, _any_text(f.dataType)) for f in dtype.fields])
    if isinstance(dtype, T.ArrayType):
        return T.ArrayType(_any_text(dtype.elementType))
    return T.VariantType() if isinstance(dtype, T.StringType) else dtype


def _only_text(value: Column, dtype: T.DataType) -> Column:
    """A value read as `_any_text(dtype)` in its own type: variants that hold no text become null."""
    if isinstance(dtype, T.StructType):
        fields = [_only_text(value[f.name], f.dataType).alias(f.name) for f in dtype.fields]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(dtype, T.ArrayType):
        return F.transform(value, lambda item: _only_text(item, dtype.elementType))
    if isinstance(dtype, T.StringType):
        return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))
    return value


def with_event(records: DataFrame, schema: T.StructType) -> DataFrame:
    """Records with their payload's `text` and `event`, its struct against `schema`.

    `event` is null unless the payload is exactly one JSON object. The strict
    parser ignores what follows a complete document, so the payload is read as
    the only element of a list and as the only field of an object: text after
    it breaks at least one of them.

    The payload is parsed once, whatever reads the result: filters on parsed
    fields do not pass the `inline`, so the parser is never copied into them.
    """
    text = records.withColumn("text", payload_text(F.col("value")))
    is_document = (
        F.try_parse_json(F.concat(F.lit("["), "text", F.lit("]"))).isNotNull()
        & F.try_parse_json(F.concat(F.lit('{"v":'), "text", F.lit("}"))).isNotNull()
    )
    is_object = is_document & F.col("text").rlike(r"^[ \t\r\n]*\{")
    event = F.when(is_object, F.from_json("text", _any_text(schema)))
    parsed = text.select("*", F.inline_outer(F.array(F.struct(event.alias("event")))))
    return parsed.withColumn("event", _only_text(F.col("event"), schema))


def parse_records(records: DataFrame, extra: tuple[str, ...] = (), event_id: bool = False) -> DataFrame:
    """Records with their parsed flat-event columns, without the arrival rank.

    Keeps `partition`, `offset` and `timestamp`, plus any `extra` record columns.
    """
    kept = ["partition", "offset", "timestamp", *extra]
    return with_event(records.select(*{*kept, "value"}), FLAT_PAYLOAD).select(
        *kept,
        F.col("event.meta.domain").alias("domain"),
        F.col("event.performer.user_id").alias("user_id"),
        F.col("event.performer.user_text").alias("user_text"),
        F.col("event.performer.user_is_bot").alias("user_is_bot"),
        F.col("event.page_id").alias("page_id"),
        F.col("event.page_title").alias("page_title"),
        parse_event_time(F.col("event.rev_timestamp")).alias("rev_timestamp"),
        *([F.col("event.meta.id").alias("event_id")] if event_id else []),
    )


def parse_mended(records: DataFrame) -> DataFrame:
    """`parse_records` with page ids that came as text read as numbers; `mended` tells which rows had one.

    The text must be ASCII digits and fit 64 bits. `value` is kept.
    """
    as_text = T.StructType([T.StructField("page_id", T.StringType())])
    text = F.col("event.page_id")
    read = with_event(records, as_text).withColumn("_id", F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("long")))
    parsed = parse_records(read, extra=("value", "_id"))
    return parsed.withColumn("page_id", F.coalesce("page_id", "_id")).withColumn("mended", F.col("_id").isNotNull()).drop("_id")


def parse_events(records: DataFrame, keep_value: bool = False) -> DataFrame:
    """Every record as a flat event with `seq`, its 1-based rank in arrival order.

    Columns: partition, offset, seq, then the flat-event columns (and the raw
    `value` when `keep_value`).
    """
    extra = ("value",) if keep_value else ()
    parsed = parse_records(records, extra)
    ranked = dense_rank_by(parsed, [F.col(c).asc() for c in ARRIVAL_ORDER])
    tail = ("value",) if keep_value else ()
    return ranked.select("partition", "offset", "seq", *PARSED_COLUMNS, *tail)


def arrival_ranks(records: DataFrame) -> DataFrame:
    """(partition, offset, seq) of every record, with the rank that `parse_events` gives; no payload is read."""
    order = [F.col(c).asc() for c in ARRIVAL_ORDER]
    return dense_rank_by(records.select(*ARRIVAL_ORDER), order).select("partition", "offset", "seq")


def arrival_key(timestamp: str = "timestamp", partition: str = "partition", offset: str = "offset", source: int = 1) -> Column:
    """A comparable arrival key of topic records, later than any archive key.

    Used where the global rank is not needed, such as in a stream: the latest
    record is the greatest key. Archive rows use `archive_key`.
    """
    return F.struct(
        F.lit(source).alias("source"), F.col(timestamp).alias("t"),
        F.col(partition).cast("bigint").alias("p"), F.col(offset).cast("bigint").alias("o"),
    )


def archive_key(seq: str = "seq") -> Column:
    """The arrival key of archive rows, ordered by `seq` and before every topic record."""
    return F.struct(
        F.lit(0).alias("source"), F.lit(None).cast("timestamp").alias("t"),
        F.lit(None).cast("bigint").alias("p"), F.col(seq).cast("bigint").alias("o"),
    )


def land_events(records: DataFrame) -> DataFrame:
    """Every record in the layout of the event archive: `seq` and all fields of the event schema.

    `seq` is the rank that `parse_events` gives. Of a payload that is no JSON
    object, only `seq` is set.
    """
    events = with_event(records, EVENT).select(*ARRIVAL_ORDER, "event")
    ranked = dense_rank_by(events, [F.col(c).asc() for c in ARRIVAL_ORDER])
    names = {"$schema": "schema_uri"}
    return ranked.select("seq", *[F.col("event").getField(f.name).alias(names.get(f.name, f.name)) for f in EVENT.fields])
