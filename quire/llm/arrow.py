"""Run a function over the rows of a table inside Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame

#: Bytes of text handed to one call unless told otherwise; a longer text comes alone.
SLICE_BYTES = 4_000_000


def map_slices(df: DataFrame, function: Callable[[list[list]], Iterable[Iterable]],
               schema: str, size_column: int | None = None,
               slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Apply ``function`` to slices of each partition and return its rows.

    ``function`` gets the slice column by column as Python lists and returns the result
    column by column. With ``size_column`` (the position of a bytes column) a slice ends
    once its values reach ``slice_bytes``, so the memory of a call does not depend on how
    many long texts lie together.
    """
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = [(0, batch.num_rows)] if batch.num_rows else []
            for start, end in (whole if size_column is None
                               else cuts(batch.column(size_column), slice_bytes)):
                columns = [column.slice(start, end - start).to_pylist()
                           for column in batch.columns]
                yield _batch(function(columns), names, arrow_types)

    arrow_types = _arrow_types(schema)
    return df.mapInArrow(run, schema)


def spare_names(df: DataFrame, *names: str) -> list[str]:
    """Names for working columns: the given ones, longer where ``df`` has such a column."""
    used, out = {column.lower() for column in df.columns}, []
    for name in names:
        while name.lower() in used:
            name += "_"
        out.append(name)
    return out


def cuts(values: pa.Array, slice_bytes: int) -> Iterator[tuple[int, int]]:
    """Where slices of about ``slice_bytes`` of a binary column begin and end; a longer value
    comes alone."""
    start, total = 0, 0
    for i, size in enumerate(pa.compute.binary_length(values).to_pylist()):
        if i > start and total + (size or 0) > slice_bytes:
            yield start, i
            start, total = i, 0
        total += size or 0
    if start < len(values):
        yield start, len(values)


def _batch(columns: Iterable, names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    arrays = [column if isinstance(column, pa.Array) else pa.array(column, type=kind)
              for column, kind in zip(columns, types, strict=True)]
    return pa.RecordBatch.from_arrays(arrays, names=names)


_TYPES = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "binary": pa.binary(),
          "string": pa.string(), "boolean": pa.bool_(), "array<int>": pa.list_(pa.int32()),
          "array<long>": pa.list_(pa.int64()), "array<double>": pa.list_(pa.float64())}


def _arrow_types(schema: str) -> list[pa.DataType]:
    return [_TYPES[field.split()[1]] for field in schema.split(", ")]
