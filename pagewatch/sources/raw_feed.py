"""The feed as raw text, the way it comes over the wire, cut into its messages.

A connection's text arrives in pieces that may end anywhere, within a line end
or a character too. Pieces are cut in parallel: each one only needs the last
byte of the piece before it, to tell whether it starts a line, and the number
of frames that ended until then. What stands on both sides of a cut is joined
again by that number.

Bytes are handled as Latin-1 text, a character each, so that nothing is lost
before a frame is whole; only then is it read as UTF-8.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagewatch.operators.adjacent import with_adjacent, with_total_before
from pagewatch.session import prepare
from pagewatch.sources.frames import messages_of_frames

PIECE_BYTES = 4 * 2**20
SLICE_PIECES, SLICE_FRAMES = 1_000, 100_000
BYTES = "ISO-8859-1"


def read_pieces(spark: SparkSession, folder: str, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """(path, piece, value): the files of `folder`, one per connection, in pieces of `piece_bytes`, however large they are."""
    prepare(spark)
    files = spark.read.format("binaryFile").load(folder).select("path", "length")
    starts = files.filter("length > 0").select("path", F.posexplode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(piece_bytes))).alias("piece", "start"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, piece, start in batch.itertuples(index=False):
                store, name = fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))
                with store.open_input_file(name) as source:
                    source.seek(start)
                    yield pd.DataFrame({"path": [path], "piece": [piece], "value": [source.read(piece_bytes)]})

    return starts.repartition("path", "piece").mapInPandas(read, "path string, piece long, value binary")


def feed_frames(pieces: DataFrame, connection: str = "connection_id") -> DataFrame:
    """(connection, frame_no, frame): the frames that a blank line ends, in order; the rest of a text is dropped.

    `pieces` has the connection, `piece` (its order) and `value` (bytes). Lines
    end at CRLF, LF or CR and come out with LF.
    """
    key, slice_of = [connection], F.floor(F.col("piece") / SLICE_PIECES)
    text = pieces.select(connection, "piece", F.decode("value", BYTES).alias("text")).filter("text != ''")
    last = F.substring("text", -1, 1)
    text = with_adjacent(text, key, "piece", last, slice_of, "before")
    # The second half of a line end that the cut went through.
    cut = (F.col("before") == "\r") & F.col("text").startswith("\n")
    text = text.withColumn("text", F.when(cut, F.substr("text", F.lit(2))).otherwise(F.col("text")))
    text = text.select(connection, "piece", F.regexp_replace("text", "\r\n?", "\n").alias("text")).filter("text != ''")
    text = with_adjacent(text, key, "piece", last, slice_of, "before")
    # At the start of a line a line end makes a blank line. An empty line more within a frame means nothing.
    starts_line = F.coalesce(F.col("before") == "\n", F.lit(True))
    text = text.select(connection, "piece", F.when(starts_line, F.concat(F.lit("\n"), "text")).otherwise(F.col("text")).alias("text"))
    parts = text.select(connection, "piece", F.split("text", "\n{2,}", -1).alias("parts"))
    parts = with_total_before(parts, key, "piece", F.size("parts") - 1, slice_of, "ended")
    parts = parts.select(connection, "piece", "ended", F.size("parts").alias("count"), F.posexplode("parts").alias("at", "part"))
    parts = parts.select(
        connection, "piece", (F.col("ended") + F.col("at")).alias("frame_no"), "part", (F.col("at") < F.col("count") - 1).alias("ends"),
        ((F.col("at") > 0) & (F.col("at") < F.col("count") - 1)).alias("whole"),
    )
    joined = parts.filter("NOT whole").groupBy(connection, "frame_no").agg(
        F.sort_array(F.collect_list(F.struct("piece", "part"))).alias("parts"), F.bool_or("ends").alias("ends")
    )
    joined = joined.filter("ends").select(connection, "frame_no", F.array_join(F.transform("parts", lambda p: p["part"]), "").alias("part"))
    frames = parts.filter("whole").select(connection, "frame_no", "part").unionByName(joined)
    return frames.select(connection, "frame_no", F.make_valid_utf8(F.encode("part", BYTES).cast("string")).alias("frame"))


def feed_messages(pieces: DataFrame, connection: str = "connection_id") -> DataFrame:
    """(connection, message_no, value): the messages of each connection, numbered from 1; repeated ones are kept."""
    messages = messages_of_frames(feed_frames(pieces, connection), (connection, "frame_no"))
    numbered = with_total_before(messages, [connection], "frame_no", F.lit(1), F.floor(F.col("frame_no") / SLICE_FRAMES), "earlier")
    return numbered.select(connection, (F.col("earlier") + 1).cast("long").alias("message_no"), "value")
