"""Token counts of documents in flat token files that have no index.

A flat file is nothing but token ids, with an end-of-document id behind each
document.  Files are cut into blocks of equal size that are read in parallel;
each block is searched for the separator as one vector.  A document that goes
on over several blocks gets its start from a running maximum over the blocks
before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, Window, functions as F

from switchboard.llm.columns import written


def document_tokens(files: DataFrame, end_id: int, width: int = 2, block_tokens: int = 1 << 22) -> DataFrame:
    """Tokens of every document in flat files of little-endian unsigned ids of ``width`` bytes.

    ``files`` has each file's ``path`` and its size in ``bytes``.  Returns
    ``path``, ``document`` (its number in the file, from 0), ``start`` (its
    first token's place in the file) and ``n_tokens`` without the separator.
    Tokens behind the last separator are a document too.  Empty files have no
    documents; null paths are ignored.  The files must lie in a store that
    ``pyarrow.fs`` reaches from every executor.
    """
    size = block_tokens * width
    blocks = (files.where("path is not null and bytes > 0").distinct()
              .withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("bytes") - 1) / size))))
              .repartition("path", "block"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, total, block in zip(batch["path"], batch["bytes"], batch["block"]):
                store, inside = fs.FileSystem.from_uri(path)
                with store.open_input_file(inside) as file:
                    ids = np.frombuffer(file.read_at(min(size, total - block * size), block * size), dtype=f"<u{width}")
                ends = np.flatnonzero(ids == end_id) + block * block_tokens
                yield pd.DataFrame({"path": path, "bytes": total, "block": block, "ends": [ends]})

    found = written(blocks.select("path", "bytes", "block").mapInPandas(
        search, "path string, bytes bigint, block bigint, ends array<bigint>"), "separators")
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # The prefix scan runs over three numbers per block: its place, its separators and the last of them.
    scanned = (found.select("path", "block", F.size("ends").alias("n"), F.try_element_at("ends", F.lit(-1)).alias("last"))
               .select("path", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n_before"),
                       F.coalesce(F.max("last").over(before), F.lit(-1)).alias("last_before")))
    placed = found.withColumn("last", F.try_element_at("ends", F.lit(-1))).join(scanned, ["path", "block"])
    tokens = F.floor(F.col("bytes") / width)
    is_last = F.col("block") == F.floor((F.col("bytes") - 1) / size)
    open_end = is_last & (F.coalesce("last", "last_before") < tokens - 1)
    ends = F.when(open_end, F.concat("ends", F.array(tokens))).otherwise(F.col("ends"))
    return (placed.withColumn("ends", ends)
            .select("path", "n_before", "last_before", "ends", F.posexplode("ends").alias("at", "end"))
            .select("path", (F.col("n_before") + F.col("at")).alias("document"),
                    (F.when(F.col("at") == 0, F.col("last_before")).otherwise(F.get("ends", F.col("at") - 1)) + 1).alias("start"), "end")
            .select("path", "document", "start", (F.col("end") - F.col("start")).alias("n_tokens")))
