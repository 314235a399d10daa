"""Runs this package's Python functions inside Spark tasks, on Arrow batches of bounded size."""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from filmstrata.sources.shipping import ship_package

# Intermediate arrays are many times larger than the input text, so tasks process it in chunks of about this size.
CHUNK_SIZE = 2**19

Batches = Iterator[pa.RecordBatch]
Rows = Iterator[tuple]


def chunk_slices(values: pa.Array) -> list[slice]:
    """Return slices that split a binary or list array into chunks of about `CHUNK_SIZE` bytes or elements."""
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    chunk_ids = np.cumsum(length_func(values).fill_null(0).to_numpy()) // CHUNK_SIZE
    boundaries = np.flatnonzero(np.diff(chunk_ids)) + 1
    return [
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(values)])
    ]


def make_chunk_udf(
    func: Callable[..., Iterable], return_type: str
) -> Callable[..., Column]:
    """Create a UDF from a function that maps Arrow arrays to one value per row, chunking by the first array."""
    ship_package(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(column[chunk] for column in columns))
            for chunk in chunk_slices(columns[0])
        )
        return pa.concat_arrays([pa.array(result, arrow_type) for result in results])

    return F.arrow_udf(apply, spark_type)


def make_row_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Create a UDF from a function that takes a single row's values. Data is still transferred in Arrow batches."""
    return make_chunk_udf(
        lambda *columns: list(map(func, *(column.to_pylist() for column in columns))),
        return_type,
    )


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Stream each partition's Arrow batches through a function."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_rows(df: DataFrame, func: Callable[[Rows], Rows], schema: str) -> DataFrame:
    """Stream each partition's rows through a function as tuples, chunking by the first column, which must be binary."""
    row_type = to_arrow_type(DataType.fromDDL(schema))

    def apply(batches: Batches) -> Batches:
        sub_batches = (
            batch[chunk] for batch in batches for chunk in chunk_slices(batch[0])
        )
        buffer, buffer_bytes = [], 0
        for row in func(
            row
            for sub_batch in sub_batches
            for row in zip(*sub_batch.to_pydict().values())
        ):
            buffer.append(row)
            buffer_bytes += sum(map(sys.getsizeof, row))
            if buffer_bytes >= CHUNK_SIZE:
                yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))
                buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))

    return map_batches(df, apply, schema)


def group_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return a boolean mask marking the first row of each group in a batch sorted by numeric keys."""
    is_start = np.arange(len(batch)) == 0
    for key in keys:
        values = batch[key].to_numpy()
        is_start[1:] |= values[1:] != values[:-1]
    return is_start


def rebatch_by_group(batches: Batches, keys: Sequence[str], batch_size: int) -> Batches:
    """Rebatch sorted input so that no group is split. Each output batch has at most `batch_size` rows plus one group."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        for start in range(0, len(batch), batch_size):
            combined = pa.concat_batches([*pending, batch.slice(start, batch_size)])
            last_group_start = np.flatnonzero(group_starts(combined, keys))[-1]
            pending = [combined.slice(last_group_start)]
            if last_group_start:
                yield combined.slice(0, last_group_start)
    yield from pending
