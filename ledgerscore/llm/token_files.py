"""Document lengths in flat token files, found by scanning for the end-of-document id.

A flat token file is a run of little-endian ids without any index; a separator id ends each
document. Files are read in blocks of fixed size by many tasks. Each block is searched for
separators with one vector comparison. A document that crosses blocks is put together afterwards
by a prefix scan over one small row per block.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Tokens that one task reads at a time.
BLOCK_TOKENS = 4_000_000


def document_lengths(files: DataFrame, separator: int, width: int = 2, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row per document of each file: `path`, `ordinal` (from 0, in file order) and `n_tokens`.

    `files` has the columns `path` and `length` (bytes), as Spark's binaryFile source gives them.
    Ids are unsigned and `width` bytes wide (2 or 4). Lengths leave out the separator. Two
    separators in a row hold an empty document; tokens after the last separator are one more
    document. An empty file has none. Repeated paths are read once. A length that is no multiple
    of `width` raises an error, since the file is cut off or of another width.
    """
    dtype = np.dtype(f"<u{width}")

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, length, block in batch.itertuples(index=False):
                if length % width:
                    raise ValueError(f"{path}: {length} bytes are not whole ids of {width} bytes")
                store, name = fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))
                with store.open_input_file(name) as f:
                    f.seek(block * block_tokens * width)
                    ids = np.frombuffer(f.read(block_tokens * width), dtype)
                ends = np.flatnonzero(ids == separator)
                yield pd.DataFrame({
                    "path": [path], "block": [block],
                    "head": [int(ends[0]) if len(ends) else len(ids)],
                    "inner": [np.diff(ends) - 1],
                    "tail": [len(ids) - 1 - int(ends[-1]) if len(ends) else len(ids)],
                    "n_ends": [len(ends)],
                })

    last = F.greatest(F.ceil(F.col("length") / F.lit(width * block_tokens)) - 1, F.lit(0))
    blocks = (
        files.select("path", "length").distinct().where("length > 0")
        .select("path", "length", F.explode(F.sequence(F.lit(0), last.cast("long"))).alias("block"))
        .repartition("path", "block")
        .mapInPandas(scan, "path string, block bigint, head bigint, inner array<bigint>, tail bigint, n_ends bigint")
    )
    return _stitched(blocks)


def _stitched(blocks: DataFrame) -> DataFrame:
    """Lengths of whole documents from what each block holds; the windows see one row per block."""
    order = Window.partitionBy("path").orderBy("block")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    # Documents that ended before the block, and the tokens since the last of those ends: all
    # blocks since then have no end, so their sizes (and the tail of the block with it) add up.
    marks = (
        blocks.withColumn("ended", F.coalesce(F.sum("n_ends").over(before), F.lit(0)))
        .withColumn("total", F.coalesce(F.sum(F.col("tail")).over(before), F.lit(0)))
        .withColumn("at_end", F.when(F.col("n_ends") > 0, F.col("total")))
    )
    carried = F.col("total") - F.coalesce(F.last("at_end", ignorenulls=True).over(before), F.lit(0))
    whole = marks.withColumn("carried", carried).withColumn(
        "open", (F.lead("block").over(order).isNull() & (F.when(F.col("n_ends") > 0, F.col("tail")).otherwise(F.col("carried") + F.col("tail")) > 0)))
    closing = F.when(F.col("n_ends") > 0, F.concat(F.array(F.col("carried") + F.col("head")), F.col("inner"))).otherwise(F.array().cast("array<bigint>"))
    rest = F.when(F.col("open"), F.array(F.when(F.col("n_ends") > 0, F.col("tail")).otherwise(F.col("carried") + F.col("tail")))).otherwise(F.array().cast("array<bigint>"))
    return (
        whole.select("path", "ended", F.posexplode(F.concat(closing, rest)).alias("at", "n_tokens"))
        .select("path", (F.col("ended") + F.col("at")).alias("ordinal"), "n_tokens")
    )
