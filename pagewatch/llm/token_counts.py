"""Token counts of the documents in flat token files without an index.

A file holds token ids of fixed width, each document closed by an
end-of-document id. Files are read in blocks by many tasks. A task searches
its block for the id in one vectorised pass and returns the positions. A
document may span blocks: a prefix scan over one small row per block carries
the last end before each block, and the number of documents before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagewatch.llm.files import open_store
from pagewatch.session import stored

BLOCK_TOKENS = 4_000_000


def document_lengths(
    spark: SparkSession, folder: str, end_id: int, token_type: str = "<u2", names: str = "*.bin", block_tokens: int = BLOCK_TOKENS
) -> DataFrame:
    """(path, document, start, n_tokens) for every document of a folder's token files.

    `document` counts from 0 within its file; the end id is not part of a
    document. Tokens after the last end id are a last document. An empty
    document between two end ids has no tokens. A file that does not hold
    whole tokens is an error.
    """
    kind = np.dtype(token_type)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path, length, block in (row for batch in batches for row in batch.itertuples(index=False)):
            if length % kind.itemsize:
                raise ValueError(f"{path} does not hold whole tokens of {kind.itemsize} bytes")
            store, own = open_store(path)
            with store.open_input_file(own) as source:
                data = source.read_at(block_tokens * kind.itemsize, block * block_tokens * kind.itemsize)
            tokens = np.frombuffer(data, kind)
            ends = np.flatnonzero(tokens == end_id) + block * block_tokens
            total = length // kind.itemsize
            if (block + 1) * block_tokens >= total and tokens[-1] != end_id:
                ends = np.append(ends, total)
            yield pd.DataFrame({"path": [path], "block": [block], "ends": [ends]})

    files = spark.read.format("binaryFile").option("pathGlobFilter", names).load(folder).select("path", "length")
    last_block = F.floor((F.col("length") - 1) / (block_tokens * kind.itemsize))
    blocks = files.filter("length > 0").select("path", "length", F.explode(F.sequence(F.lit(0), last_block)).alias("block"))
    found = stored(blocks.repartition("path", "block").mapInPandas(search, "path string, block long, ends array<long>"), "ends")
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    size = F.size("ends")
    carried = found.filter(size > 0).select("path", "block", size.alias("n"), F.element_at("ends", -1).alias("last")).select(
        "path", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"),
        F.coalesce(F.max("last").over(before), F.lit(-1)).alias("previous"),
    )
    starts = F.concat(F.array("previous"), F.slice("ends", 1, size - 1))
    return found.join(carried, ["path", "block"]).select(
        "path", "first", F.posexplode(F.arrays_zip(starts.alias("previous"), F.col("ends").alias("end"))).alias("place", "span")
    ).select(
        "path", (F.col("first") + F.col("place")).alias("document"), (F.col("span.previous") + 1).alias("start"),
        (F.col("span.end") - F.col("span.previous") - 1).alias("n_tokens"),
    )
