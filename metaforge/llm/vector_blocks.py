"""Search vectors in blocks, each held by one task while all queries pass by it.

A block is read once and indexed once. Queries follow it in small batches, so a
task holds one block and one batch, however many queries there are. Each query
goes to every block; blocks grow with the table up to a number of bytes, which
keeps these copies few.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metaforge.sources.package import ship_package

#: A block holds up to this many bytes of components; small tables are split for all cores, but not below the second.
BLOCK_BYTES, LEAST_BYTES = 32 << 20, 1 << 20


def whole_numbers(vectors: DataFrame, id: str, vector: str, scale: int, *more: Column) -> DataFrame:
    """``id``, ``v`` and ``more`` of the rows that can take part: id and vector are there, and all components are finite.

    ``v`` holds the components times ``scale``, rounded down.
    """
    v = F.col(vector)
    sound = F.col(id).isNotNull() & v.isNotNull() & ~F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.filter(F.coalesce(sound, F.lit(False))).select(
        F.col(id).cast("long").alias("id"), F.transform(v, lambda x: F.floor(scale * x.cast("double"))).alias("v"), *more)


def matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = vectors.flatten().to_numpy()
    return out


def search_blocks(rows: DataFrame, asking: DataFrame, index: Callable[[pa.Table, np.ndarray], Callable], schema: str) -> DataFrame:
    """What ``asking`` finds in each block of ``rows``.

    Both have columns ``id`` and ``v`` (whole numbers) and the same others;
    ``asking`` has one more, ``ask``, a struct. ``index`` takes a block as a
    table and a matrix and returns a function that does the same with a batch
    of queries and returns a batch of ``schema``. Equal rows share a block.
    """
    spark = rows.sparkSession
    ship_package(spark)
    components, width = rows.agg(F.sum(F.size("v")), F.max(F.size("v"))).first()
    size, width = 8 * (components or 0), width or 0
    blocks = max(-(-size // BLOCK_BYTES), min(spark.sparkContext.defaultParallelism, -(-size // LEAST_BYTES)), 1)
    number = F.pmod(F.xxhash64("id", "v"), F.lit(blocks)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    both = rows.withColumns({"ask": F.lit(None).cast(asking.schema["ask"].dataType), "block": number}).unionByName(
        asking.withColumn("block", every))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, search = [], None
        for batch in batches:
            asks = batch.column("ask").is_valid()
            if search is None:
                own.append(batch.filter(pc.invert(asks)))
            queries = pa.Table.from_batches([batch.filter(asks)])
            if queries.num_rows:
                if search is None:
                    block, own = pa.Table.from_batches(own), []
                    search = index(block.drop_columns(["v"]), np.concatenate([matrix(v, width) for v in block["v"].chunks]))
                yield search(queries.drop_columns(["v"]), np.concatenate([matrix(v, width) for v in queries["v"].chunks]))

    dealt = both.repartitionById(blocks, "block").sortWithinPartitions(F.col("ask").isNotNull())
    return dealt.drop("block").mapInArrow(run, schema)
