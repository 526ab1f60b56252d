"""Helpers for functions that run over Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of a string column as UTF-8 bytes; null is empty."""
    if column.null_count:
        column = column.fill_null("")
    return column.cast(pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()).to_pylist()


def strings(column: pa.Array) -> list[str]:
    """The texts of a string column; null is empty."""
    return [x or "" for x in column.to_pylist()]


def map_batches(df: DataFrame, function: Callable[..., pa.RecordBatch], schema: str, *args) -> DataFrame:
    """Apply `function(batch, *args)` to each Arrow batch of `df`; it returns a batch with `schema`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield function(batch, *args)

    return df.mapInArrow(run, schema)
