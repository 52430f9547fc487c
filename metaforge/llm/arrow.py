"""Add columns that Python computes from one column, in small Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metaforge.sources.package import ship_package

ROWS_AT_ONCE = 256


def add_columns(df: DataFrame, source: str | Column, fields: list[T.StructField],
                start: Callable[[], Callable[[pa.Array], list[pa.Array]]],
                keep: list[str] | None = None) -> DataFrame:
    """``df`` with ``fields`` computed from ``source``, a column or its name.

    ``start`` runs once in each task and returns the function that turns a
    batch of source values into one array for each field. ``keep`` names the
    columns to carry along (all by default); a carried column with the name of
    a new field gives way to it. Results leave in batches of 256 rows, so
    memory follows the length of the texts, not the size of a partition.
    """
    ship_package(df.sparkSession)
    new = {f.name.lower() for f in fields}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in new]
    names = [*kept, *(f.name for f in fields)]
    schema = T.StructType([*(df.schema[c] for c in kept), *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *compute(part.columns[-1])], names=names)
            batch = part = None
            pa.default_memory_pool().release_unused()  # Arrow would keep the memory for later batches

    return df.select(*(F.col(f"`{c}`") for c in kept), (F.col(source) if isinstance(source, str) else source).alias("source of the new columns")).mapInArrow(run, schema)
